-- uses: ingest_registry
SELECT outbreak_id, count(*) AS n_reports, count(DISTINCT case_id) AS n_cases, count(DISTINCT county_fips) AS n_counties,
       min(report_date) AS first_date, max(report_date) AS last_date,
       first(report_date ORDER BY on_date DESC, report_date) AS peak_date,
       first(condition_name ORDER BY of_condition DESC, condition_name) AS main_condition,
       count(*) FILTER (hospitalized_bin = 1) AS n_hospitalized, count(*) FILTER (died_bin = 1) AS n_died
FROM (
    SELECT *, count(report_date) OVER (PARTITION BY outbreak_id, report_date) AS on_date,
           count(condition_name) OVER (PARTITION BY outbreak_id, condition_name) AS of_condition
    FROM ingest_registry
    WHERE outbreak_id IS NOT NULL
)
GROUP BY outbreak_id
