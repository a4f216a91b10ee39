-- uses: ingest_discharges, county_year_rates, condition_chart_series, annual_case_trend
SELECT * FROM (VALUES
    ('discharges', 'raw_rows', (SELECT count(*) FROM hospital_discharges)),
    ('discharges', 'duplicates_removed', (SELECT count(*) FROM cleaned_bills WHERE NOT is_kept)),
    ('discharges', 'clean_rows', (SELECT count(*) FROM ingest_discharges)),
    ('registry', 'raw_rows', (SELECT count(*) FROM disease_registry)),
    ('registry', 'dates_parsed', (SELECT count(report_date) FROM ingest_registry)),
    ('registry', 'clean_rows', (SELECT count(*) FROM ingest_registry)),
    ('rates', 'denominator_rows', (SELECT count(*) FROM population_denominators)),
    ('rates', 'counties', (SELECT count(DISTINCT county_fips) FROM load_denominators)),
    ('rates', 'years', (SELECT count(DISTINCT year) FROM load_denominators)),
    ('rates', 'cells', (SELECT count(*) FROM master_incidence)),
    ('rates', 'cells_without_denominator', (SELECT count(*) FROM master_incidence WHERE population_total IS NULL)),
    ('rates', 'county_years', (SELECT count(*) FROM county_year_rates)),
    ('rates', 'conditions', (SELECT count(*) FROM condition_summary)),
    ('summaries', 'chart_rows', (SELECT count(*) FROM condition_chart_series)),
    ('summaries', 'trend_rows', (SELECT count(*) FROM annual_case_trend))
) AS counts(stage, metric, value)
