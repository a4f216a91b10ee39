-- uses: parsed_bills
WITH fields AS (
    SELECT row_no, kept_row_no, field, value
    FROM parsed_bills UNPIVOT INCLUDE NULLS (value FOR field IN (
        discharge_date, los_days, primary_dx_icd10, secondary_dx_icd10, patient_age, patient_sex, patient_zip, facility_id, county_fips))
)
SELECT dropped.row_no, dropped.field, dropped.kept_row_no, kept.value AS kept_value, dropped.value AS dropped_value
FROM fields dropped JOIN fields kept ON kept.row_no = dropped.kept_row_no AND kept.field = dropped.field
WHERE kept.value IS DISTINCT FROM dropped.value
