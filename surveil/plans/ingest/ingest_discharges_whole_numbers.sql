-- uses: ingest_discharges, parsed_bills
WITH whole AS (
    SELECT row_no, try_cast(trunc(los_days_number) AS INT) AS days,
           CASE WHEN trunc(patient_age_number) BETWEEN 0 AND 120 THEN trunc(patient_age_number)::INT END AS age
    FROM parsed_bills
)
SELECT s.* REPLACE (
    days AS los_days_recorded, age AS patient_age, (age IS NOT NULL)::INT AS age_valid,
    CASE WHEN regexp_matches(primary_dx_icd10, '^[ABCEIJKN]') THEN icd10_chapter ELSE 'Other' END AS icd10_chapter)
FROM ingest_discharges s JOIN whole USING (row_no)
