-- uses: first_cases
SELECT c.row_no, c.case_id, condition_name, county_fips, report_date, sex, patient_age,
       min(alike.row_no) AS first_row_no, count(*) AS n_alike
FROM first_cases c JOIN first_cases alike USING (condition_name, county_fips, report_date, sex, patient_age)
GROUP BY ALL
HAVING first_row_no < c.row_no
