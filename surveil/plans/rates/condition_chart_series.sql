-- uses: condition_summary
SELECT series, row_number() OVER (PARTITION BY series ORDER BY value NULLS LAST, condition_name)::INT AS position,
       condition_name, value,
       CASE WHEN series = 'mean_rate_100k' THEN printf('%.1f  (n=%d)', value, total_cases) END AS label
FROM condition_summary UNPIVOT INCLUDE NULLS (value FOR series IN (mean_rate_100k, hospitalization_rate, case_fatality_rate))
