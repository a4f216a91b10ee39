-- uses: ingest_registry
WITH marked AS (
    SELECT *, coalesce(report_date - lag(report_date) OVER (PARTITION BY outbreak_id ORDER BY report_date) > 14, true) AS opens
    FROM ingest_registry
    WHERE outbreak_id IS NOT NULL AND report_date IS NOT NULL
)
SELECT outbreak_id, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS n_reports,
       count(*) FILTER (hospitalized_bin = 1) AS n_hospitalized
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY outbreak_id ORDER BY report_date) AS wave FROM marked)
GROUP BY outbreak_id, wave
