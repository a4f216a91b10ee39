-- uses: ingest_discharges, ingest_registry
SELECT *
FROM (
    SELECT 'hospital_discharge' AS dataset, row_no, unnest([
        CASE WHEN mrn IS NULL OR admit_date IS NULL THEN 'key_missing' END,
        CASE WHEN discharge_date < admit_date THEN 'discharge_before_admission' END,
        CASE WHEN los_days_recorded < 1 THEN 'los_below_one' END,
        CASE WHEN NOT regexp_full_match(coalesce(county_fips, ''), '\d{5}') THEN 'county_invalid' END]) AS rule
    FROM ingest_discharges
    UNION ALL
    SELECT 'reportable_disease_registry', row_no, unnest([
        CASE WHEN case_id IS NULL THEN 'key_missing' WHEN row_no > min(row_no) OVER (PARTITION BY case_id) THEN 'case_id_repeated' END,
        CASE WHEN patient_age NOT BETWEEN 0 AND 120 THEN 'age_out_of_range' END,
        CASE WHEN icd10_code IN (SELECT icd10_code FROM condition_crosswalk)
                  AND condition_name IN (SELECT condition_name FROM condition_crosswalk)
                  AND NOT EXISTS (FROM condition_crosswalk x WHERE x.icd10_code = r.icd10_code AND x.condition_name = r.condition_name)
             THEN 'code_contradicts_condition' END,
        CASE WHEN NOT regexp_full_match(coalesce(county_fips, ''), '\d{5}') THEN 'county_invalid' END])
    FROM ingest_registry r
)
WHERE rule IS NOT NULL
