-- uses: master_incidence
SELECT county_fips, year, sum(case_count)::BIGINT AS total_cases, population_total,
       sum(hospitalized_n) AS total_hospitalized, sum(died_n) AS total_deaths,
       round_even(total_cases / nullif(population_total, 0) * 1e5 * 1e2, 0) / 1e2 AS all_condition_rate_100k
FROM master_incidence
GROUP BY county_fips, year, population_total
