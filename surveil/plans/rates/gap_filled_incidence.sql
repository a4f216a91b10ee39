-- uses: master_incidence, fill_denominator_gaps
SELECT county_fips, year, condition_name, case_count, population_estimate, coalesce(method, 'none') AS method,
       case_count / population_estimate * 1e5 AS rate_100k
FROM master_incidence LEFT JOIN fill_denominator_gaps USING (county_fips, year)
