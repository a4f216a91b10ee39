-- uses: master_incidence, counted_cases
WITH late AS (
    SELECT c.county_fips, year, c.condition_name, count(*) AS n
    FROM counted_cases c JOIN disease_registry USING (row_no)
    WHERE year(received_at) > report_year
    GROUP BY ALL
)
SELECT county_fips, year, condition_name, case_count - coalesce(n, 0) AS provisional_count, coalesce(n, 0) AS late_count,
       case_count AS final_count,
       round_even(provisional_count / nullif(population_total, 0) * 1e5 * 1e2, 0) / 1e2 AS provisional_rate_100k,
       incidence_rate_100k AS final_rate_100k
FROM master_incidence LEFT JOIN late USING (county_fips, year, condition_name)
