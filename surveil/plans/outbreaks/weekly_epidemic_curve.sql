-- uses: counted_cases
WITH weeks AS (
    SELECT DISTINCT condition_name, DATE '2020-01-05' + 7 * unnest(range(208))::INT AS week_start FROM condition_crosswalk
), counts AS (
    SELECT condition_name, week_start, count(case_id) AS case_count, count(*) FILTER (is_outbreak_case = 0) AS sporadic_count
    FROM weeks LEFT JOIN counted_cases USING (condition_name, week_start)
    GROUP BY ALL
)
SELECT *, avg(case_count) OVER (PARTITION BY condition_name ORDER BY week_start ROWS 3 PRECEDING) AS moving_mean,
       (sum(case_count) OVER (PARTITION BY condition_name ORDER BY week_start))::BIGINT AS cumulative_count
FROM counts
