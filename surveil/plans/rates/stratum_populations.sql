-- The residents of every county-year by sex and by age band.
-- uses: load_denominators
SELECT county_fips, year, population_total,
       unnest(['male', 'female', 'under18', '18to64', '65plus']) AS stratum,
       unnest([population_male, population_female, population_under18, working_age, population_65plus]) AS population,
       population_under18 > 0 AND working_age > 0 AND population_65plus > 0 AS has_all_bands
FROM (SELECT *, population_total - population_under18 - population_65plus AS working_age FROM load_denominators)
