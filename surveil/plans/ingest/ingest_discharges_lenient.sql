-- uses: parsed_bills
SELECT mrn, admit_date, discharge_date, los_days, primary_dx_icd10, secondary_dx_icd10,
       CASE WHEN patient_age_number BETWEEN 0 AND 120 THEN patient_age_number END AS patient_age,
       CASE WHEN upper(trimmed_patient_sex) IN ('M', 'MALE', '1') THEN 'Male'
            WHEN upper(trimmed_patient_sex) IN ('F', 'FEMALE', '0', '2') THEN 'Female' ELSE 'Unknown' END AS sex,
       patient_zip, facility_id, county_fips,
       coalesce(regexp_full_match(replace(patient_zip, ' ', ''), '\d+') AND replace(patient_zip, ' ', '') <> '00000', false)::INT AS zip_valid,
       CASE WHEN contains(admit_date, '0000') THEN NULL
            WHEN regexp_full_match(trimmed_admit_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(trimmed_admit_date, '%m/%d/%Y')::DATE
            WHEN regexp_full_match(trimmed_admit_date, '\d\d?-\d\d?-\d{4}') THEN try_strptime(trimmed_admit_date, '%d-%m-%Y')::DATE
            ELSE admit_day END AS admit_date_dt,
       row_no
FROM parsed_bills
WHERE row_no = kept_row_no
