-- uses: parsed_reports
SELECT case_id, report_day AS report_date, year(report_day)::INT AS report_year, titled_condition AS condition_name,
       icd10_code, age AS patient_age,
       CASE WHEN patient_sex IN ('Male', 'Female') THEN patient_sex ELSE 'Unknown' END AS sex,
       repeat('0', 5 - length(trimmed_county_fips)) || trimmed_county_fips AS county_fips,
       outbreak_id, (outbreak_id IS NOT NULL)::INT AS is_outbreak_case,
       hospitalized, CASE hospitalized WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS hospitalized_bin,
       died, CASE died WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS died_bin,
       source_lab, (age IS NULL)::INT AS age_missing, row_no
FROM parsed_reports
