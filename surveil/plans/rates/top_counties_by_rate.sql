-- uses: master_incidence
SELECT year, condition_name,
       row_number() OVER (PARTITION BY year, condition_name
                          ORDER BY incidence_rate_100k DESC, case_count DESC, county_fips)::INT AS position,
       county_fips, case_count, population_total, incidence_rate_100k
FROM master_incidence
WHERE incidence_rate_100k IS NOT NULL AND case_count >= 5
QUALIFY position <= 10
