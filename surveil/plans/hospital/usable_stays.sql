-- uses: ingest_discharges
SELECT * FROM ingest_discharges WHERE los_days_calculated >= 0 AND mrn <> 'MRN0000000000'
