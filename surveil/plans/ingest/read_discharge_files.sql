-- uses: judged_lines, missing_tokens
WITH split AS (
    SELECT file_name, line_no,
           regexp_extract_all(content || ',', '([^,"]*|"(?:[^"]|"")*"),', 1)
               .list_transform(lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
               .list_transform(lambda field: if(list_contains(tokens, field), NULL, field)) AS f
    FROM judged_lines, missing_tokens
    WHERE header_ok AND well_formed AND NOT is_first
)
SELECT file_name, line_no, f[1] AS mrn, f[2] AS admit_date, f[3] AS discharge_date, f[4] AS los_days,
       f[5] AS primary_dx_icd10, f[6] AS secondary_dx_icd10, f[7] AS patient_age, f[8] AS patient_sex,
       f[9] AS patient_zip, f[10] AS facility_id, f[11] AS county_fips
FROM split
