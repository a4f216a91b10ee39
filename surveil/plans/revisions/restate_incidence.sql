-- uses: master_incidence, apply_case_updates
WITH corrected AS (
    SELECT county_fips, report_year AS year, condition_name, count(*) AS cases,
           count(*) FILTER (hospitalized_bin = 1) AS hospitalized, count(*) - count(hospitalized_bin) AS hospitalized_unknown,
           count(*) FILTER (died_bin = 1) AS died, count(*) - count(died_bin) AS died_unknown, count(outbreak_id) AS in_outbreaks
    FROM apply_case_updates
    GROUP BY 1, 2, 3
)
SELECT county_fips, year, condition_name, if(cases IS NULL, 'deleted', 'updated') AS change,
       case_count AS old_case_count, cases AS new_case_count,
       hospitalized_n AS old_hospitalized_n, hospitalized::DOUBLE AS new_hospitalized_n,
       died_n AS old_died_n, died::DOUBLE AS new_died_n, incidence_rate_100k AS old_rate_100k,
       round_even(cases / nullif(population_total, 0) * 1e5 * 1e2, 0) / 1e2 AS new_rate_100k
FROM master_incidence LEFT JOIN corrected USING (county_fips, year, condition_name)
WHERE cases IS NULL OR case_count <> cases OR hospitalized_n <> hospitalized OR hospitalized_unk <> hospitalized_unknown
      OR died_n <> died OR died_unk <> died_unknown OR outbreak_cases <> in_outbreaks
