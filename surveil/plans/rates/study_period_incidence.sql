-- uses: ingest_registry_flagged, load_denominators
SELECT f.county_fips, d.year, condition_clean AS condition, count(*) AS case_count, population_total AS population,
       count(*) / nullif(population_total, 0) * 1e5 AS incidence_rate_per_100k,
       count(*) FILTER (hospitalized = 'Yes') / nullif(count(*) FILTER (hospitalized IN ('Yes', 'No')), 0) AS pct_hospitalized
FROM ingest_registry_flagged f
JOIN disease_registry USING (row_no)
JOIN load_denominators d ON d.county_fips = f.county_fips AND d.year = report_year
WHERE fips_valid = 1 AND date_parse_error = 0 AND report_year BETWEEN 2020 AND 2023
GROUP BY f.county_fips, d.year, condition_clean, population_total
