-- uses: discharge_quality_report, registry_quality_report, ingest_discharges
SELECT *, n_affected / nullif(n_checked, 0) * 100 AS pct_affected
FROM (
    SELECT *, if("check" LIKE 'Duplicate%', (SELECT count(*) FROM hospital_discharges), (SELECT count(*) FROM ingest_discharges)) AS n_checked
    FROM discharge_quality_report
    UNION ALL
    SELECT *, (SELECT count(*) FROM disease_registry) FROM registry_quality_report
)
