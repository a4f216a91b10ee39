SELECT repeat('0', 5 - length(county_fips)) || county_fips AS county_fips, year,
       max(COLUMNS('population_.*')), count(*) AS source_rows
FROM population_denominators
GROUP BY 1, 2
