-- The clean columns of every discharge record, re-submissions included.
-- uses: parsed_bills
SELECT mrn, admit_day AS admit_date, discharge_day AS discharge_date, los_days_number AS los_days_recorded,
       (discharge_day - admit_day)::INT AS los_days_calculated, primary_dx_icd10, secondary_dx_icd10,
       CASE WHEN patient_age_number BETWEEN 0 AND 120 THEN patient_age_number END AS patient_age,
       CASE WHEN trimmed_patient_sex IN ('M', 'MALE', 'Male', '1') THEN 'Male'
            WHEN trimmed_patient_sex IN ('F', 'FEMALE', 'Female', '2') THEN 'Female' ELSE 'Unknown' END AS sex,
       repeat('0', 5 - length(trimmed_patient_zip)) || trimmed_patient_zip AS patient_zip,
       facility_id, year(admit_day)::INT AS admit_year,
       coalesce(patient_age_number BETWEEN 0 AND 120, false)::INT AS age_valid,
       coalesce(regexp_full_match(trimmed_patient_zip, '\d{1,5}') AND regexp_matches(trimmed_patient_zip, '[1-9]'), false)::INT AS zip_valid,
       -- ICD-10 chapters by first letter.
       coalesce(MAP {
           'A': 'Infectious / Parasitic', 'B': 'Infectious / Parasitic', 'C': 'Neoplasms', 'D': 'Blood / Immune',
           'E': 'Endocrine / Metabolic', 'F': 'Mental / Behavioral', 'G': 'Nervous System', 'H': 'Eye / Ear',
           'I': 'Circulatory', 'J': 'Respiratory', 'K': 'Digestive', 'L': 'Skin', 'M': 'Musculoskeletal',
           'N': 'Genitourinary', 'O': 'Pregnancy', 'P': 'Perinatal', 'Q': 'Congenital', 'R': 'Symptoms / Signs',
           'S': 'Injury / Poisoning', 'T': 'Injury / Poisoning', 'Z': 'Factors / Health Status'
       }[upper(primary_dx_icd10[1])], 'Unknown') AS icd10_chapter,
       repeat('0', 5 - length(trimmed_county_fips)) || trimmed_county_fips AS county_fips,
       row_no, row_no = kept_row_no AS is_kept
FROM parsed_bills
