-- uses: master_incidence, ingest_registry_flagged
SELECT r.report_year AS year, r.condition_name,
       CASE WHEN r.report_date IS NULL THEN 'no_date'
            WHEN r.county_fips IS NULL THEN 'no_county'
            WHEN r.condition_name IS NULL THEN 'no_condition'
            WHEN r.case_id IS NULL THEN 'no_case_id'
            WHEN m.incidence_rate_100k IS NULL THEN 'no_rate'
            ELSE 'rated' END AS master_fate,
       CASE WHEN f.date_parse_error = 1 THEN 'no_date'
            WHEN f.fips_valid = 0 THEN 'invalid_county'
            WHEN f.report_year NOT BETWEEN 2020 AND 2023 THEN 'outside_period'
            WHEN d.year IS NULL THEN 'no_denominator'
            ELSE 'kept' END AS study_fate,
       count(*) AS n_reports, count(*) FILTER (hospitalized_bin = 1) AS n_hospitalized,
       count(*) FILTER (died_bin = 1) AS n_died
FROM ingest_registry r
JOIN ingest_registry_flagged f USING (row_no)
LEFT JOIN master_incidence m ON m.county_fips = r.county_fips AND m.year = r.report_year AND m.condition_name = r.condition_name
LEFT JOIN load_denominators d ON d.county_fips = f.county_fips AND d.year = f.report_year
GROUP BY ALL
