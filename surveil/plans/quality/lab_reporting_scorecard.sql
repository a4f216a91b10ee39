-- uses: parsed_reports
SELECT source_lab, count(*) AS n_reports, count(*) - count(report_day) AS n_bad_dates,
       count(*) FILTER (report_date LIKE '%/%') AS n_slash_dates, count(*) - count(age) AS n_missing_age,
       count(*) - count(*) FILTER (hospitalized IN ('Yes', 'No') AND died IN ('Yes', 'No')) AS n_unknown_outcome,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 50 + 99) // 100] AS median_delay_days,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 90 + 99) // 100] AS p90_delay_days
FROM (SELECT *, (received_at::DATE - report_day)::INT AS delay FROM parsed_reports)
GROUP BY source_lab
