-- uses: parsed_reports
SELECT received_at::DATE AS received_date, count(*) AS n_rows, count(*) - count(report_day) AS n_bad_dates,
       count(*) FILTER (report_date LIKE '%/%') AS n_slash_dates, count(*) - count(age) AS n_missing_age,
       count(*) - count(*) FILTER (patient_sex IN ('Male', 'Female', 'Unknown')) AS n_invalid_sex
FROM parsed_reports
GROUP BY ALL
