-- uses: master_incidence, populated_counties
WITH paired AS (
    SELECT county_fips, year, condition_name, coalesce(case_count, 0) AS case_count, coalesce(earlier, 0) AS previous_count
    FROM master_incidence
    FULL JOIN (SELECT county_fips, year + 1 AS year, condition_name, case_count AS earlier FROM master_incidence)
         USING (county_fips, year, condition_name)
)
SELECT p.*, case_count / now.population_total * 1e5 AS rate_100k, previous_count / past.population_total * 1e5 AS previous_rate_100k,
       rate_100k / nullif(previous_rate_100k, 0) AS rate_ratio
FROM paired p
JOIN populated_counties now ON now.county_fips = p.county_fips AND now.year = p.year
JOIN populated_counties past ON past.county_fips = p.county_fips AND past.year = p.year - 1
