-- uses: counted_cases
SELECT left(c.county_fips, 2) AS state, c.condition_name, week_start,
       count(*) FILTER (received_at::DATE - (week_start + 6) <= 14) AS on_time_count,
       count(*) FILTER (received_at::DATE - (week_start + 6) > 14) AS late_count
FROM counted_cases c JOIN disease_registry USING (row_no)
GROUP BY ALL
