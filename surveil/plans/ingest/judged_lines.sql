-- Every line of the delivered files, with its file's verdict and whether it is a well-formed record.
SELECT *, line_no = min(line_no) OVER file AS is_first,
       regexp_replace(arg_min(content, line_no) OVER file, '^\x{FEFF}', '')
           = 'mrn,admit_date,discharge_date,los_days,primary_dx_icd10,secondary_dx_icd10,'
             || 'patient_age,patient_sex,patient_zip,facility_id,county_fips' AS header_ok,
       regexp_full_match(content || ',', '(([^,"]*|"([^"]|"")*"),){11}') AS well_formed
FROM (SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS content FROM discharge_file_lines)
WINDOW file AS (PARTITION BY file_name)
