-- uses: master_incidence, populated_counties
SELECT condition_name, (SELECT count(*) FROM populated_counties) AS n_county_years,
       (SELECT count(*) FROM populated_counties) - count(*) FILTER (population_total > 0 AND case_count > 0) AS n_without_cases,
       coalesce(sum(case_count) FILTER (population_total > 0), 0)::BIGINT AS total_cases,
       coalesce(sum(case_count / population_total * 1e5) FILTER (population_total > 0), 0)
           / (SELECT nullif(count(*), 0) FROM populated_counties) AS mean_rate_100k,
       total_cases / (SELECT sum(population_total) FROM populated_counties) * 1e5 AS pooled_rate_100k
FROM master_incidence
GROUP BY condition_name
