-- The reports that enter a cell's case count, with their year and week.
-- uses: ingest_registry
SELECT *, report_year AS year, report_date - dayofweek(report_date)::INT AS week_start
FROM ingest_registry
WHERE case_id IS NOT NULL AND county_fips IS NOT NULL AND report_year IS NOT NULL AND condition_name IS NOT NULL
