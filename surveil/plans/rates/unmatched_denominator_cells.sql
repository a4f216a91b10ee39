-- uses: master_incidence, load_denominators
SELECT county_fips, year, condition_name, case_count,
       CASE WHEN county_fips NOT IN (SELECT county_fips FROM load_denominators) THEN 'county_unknown'
            WHEN EXISTS (FROM load_denominators d WHERE d.county_fips = m.county_fips AND d.year = m.year) THEN 'population_null'
            ELSE 'year_missing' END AS reason
FROM master_incidence m
WHERE population_total IS NULL
