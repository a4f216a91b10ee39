-- uses: counted_cases, load_denominators
WITH RECURSIVE reached(code, successor) AS (
    SELECT old_fips, new_fips FROM county_code_changes
    UNION
    SELECT code, new_fips FROM reached JOIN county_code_changes ON old_fips = successor
), totals AS (
    SELECT coalesce(successor, county_fips) AS county_fips, year, count(*) AS total_cases, count(successor) AS recoded_cases
    FROM counted_cases
    LEFT JOIN (FROM reached WHERE successor NOT IN (SELECT old_fips FROM county_code_changes)) ON code = county_fips
    GROUP BY 1, 2
)
SELECT totals.*, population_total, CASE WHEN population_total > 0 THEN total_cases / population_total * 1e5 END AS rate_100k
FROM totals LEFT JOIN load_denominators USING (county_fips, year)
