-- uses: master_incidence, populated_counties
WITH totals AS (
    SELECT year, left(county_fips, 2) AS state, condition_name, sum(case_count)::BIGINT AS total_cases,
           sum(hospitalized_n) AS total_hospitalized, sum(died_n) AS total_deaths
    FROM master_incidence
    WHERE population_total > 0
    GROUP BY year, CUBE (state, condition_name)
), populated AS (
    SELECT *, (SELECT sum(population_total) FROM populated_counties p
               WHERE p.year = t.year AND (t.state IS NULL OR left(p.county_fips, 2) = t.state))::BIGINT AS population
    FROM totals t
)
SELECT *, total_cases / population * 1e5 AS rate_100k FROM populated
