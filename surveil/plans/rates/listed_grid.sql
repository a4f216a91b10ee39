-- Every populated county-year with its cases of every listed condition, zeros included.
-- uses: master_incidence, populated_counties
SELECT g.*, coalesce(case_count, 0) AS case_count
FROM (SELECT *, unnest((SELECT list(DISTINCT condition_name) FROM condition_crosswalk)) AS condition_name FROM populated_counties) g
LEFT JOIN master_incidence USING (county_fips, year, condition_name)
