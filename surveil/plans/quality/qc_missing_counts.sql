-- uses: ingest_discharges_lenient, ingest_registry_flagged
SELECT 'hospital_discharge' AS dataset, 'patient_age' AS variable, count(patient_age) AS n, count(*) - n AS n_missing
FROM ingest_discharges_lenient
UNION ALL
SELECT 'reportable_disease_registry', 'report_year', count(report_year) AS n, count(*) - n FROM ingest_registry_flagged
UNION ALL
SELECT 'reportable_disease_registry', 'report_month', count(report_month) AS n, count(*) - n FROM ingest_registry_flagged
