-- uses: ingest_discharges
WITH nights AS (
    SELECT facility_id, admit_date + unnest(range(los_days_calculated))::INT AS night
    FROM ingest_discharges
    WHERE facility_id IS NOT NULL
)
SELECT facility_id, date_trunc('month', night)::DATE AS month, sum(beds)::BIGINT AS patient_nights,
       sum(beds) / day(last_day(min(night))) AS mean_beds, max(beds) AS peak_beds
FROM (SELECT *, count(*) AS beds FROM nights GROUP BY ALL)
GROUP BY 1, 2
