-- uses: ingest_registry
SELECT *, CASE WHEN report_date IS NULL THEN 'no_date' WHEN county_fips IS NULL THEN 'no_county'
               WHEN condition_name IS NULL THEN 'no_condition' END AS hold_reason
FROM ingest_registry
