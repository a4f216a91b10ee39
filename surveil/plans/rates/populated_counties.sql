-- uses: load_denominators
SELECT county_fips, year, population_total FROM load_denominators WHERE population_total > 0
