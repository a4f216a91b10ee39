-- uses: counted_cases
WITH weekly AS (
    SELECT county_fips, condition_name, week_start, count(*) AS case_count FROM counted_cases GROUP BY ALL
), baselines AS (
    SELECT w.county_fips, w.condition_name, w.week_start, w.case_count, list(coalesce(earlier.case_count, 0)) AS counts
    FROM (SELECT *, week_start - 7 * unnest(range(1, 9))::INT AS earlier_week FROM weekly WHERE case_count >= 3) w
    LEFT JOIN weekly earlier
         ON earlier.county_fips = w.county_fips AND earlier.condition_name = w.condition_name AND earlier.week_start = earlier_week
    GROUP BY ALL
), in_eighths AS (
    SELECT *, 8 * case_count - list_sum(counts) AS excess,
           list_sum(list_transform(counts, lambda n: (8 * n - list_sum(counts)) * (8 * n - list_sum(counts)))) AS squares
    FROM baselines
)
SELECT county_fips, condition_name, week_start, case_count, list_avg(counts) AS baseline_mean, list_stddev_samp(counts) AS baseline_std
FROM in_eighths
WHERE excess > 0 AND 7 * excess * excess > 9 * squares
