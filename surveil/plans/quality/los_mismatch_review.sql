-- uses: ingest_discharges
SELECT row_no, mrn, facility_id, admit_date, discharge_date, los_days_recorded, los_days_calculated,
       los_days_recorded - los_days_calculated AS difference_days
FROM ingest_discharges
WHERE los_days_recorded <> los_days_calculated
