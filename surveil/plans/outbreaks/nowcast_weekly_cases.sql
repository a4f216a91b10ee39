-- uses: counted_cases
WITH arrivals AS (
    SELECT c.condition_name, week_start, received_at::DATE AS arrived FROM counted_cases c JOIN disease_registry USING (row_no)
), recent AS (
    SELECT DISTINCT condition_name, DATE '2023-12-24' - 7 * unnest(range(8))::INT AS week_start FROM condition_crosswalk
), counts AS (
    SELECT condition_name, week_start, count(*) FILTER (arrived <= DATE '2023-12-30') AS count_so_far, count(arrived) AS final_count
    FROM recent LEFT JOIN arrivals USING (condition_name, week_start)
    GROUP BY ALL
)
SELECT condition_name, week_start, count_so_far, completeness, count_so_far / nullif(completeness, 0) AS nowcast, final_count
FROM (
    SELECT *, (SELECT avg((arrived - a.week_start <= DATE '2023-12-30' - c.week_start)::INT) FROM arrivals a
               WHERE a.week_start <= DATE '2023-12-24' - 7 * 26 AND arrived <= DATE '2023-12-30') AS completeness
    FROM counts c
)
