-- uses: cleaned_bills
SELECT b.facility_id, date_trunc('month', received_at)::DATE AS received_month, count(*) AS n_rows,
       count(*) FILTER (NOT is_kept) AS n_duplicates,
       count(*) FILTER (is_kept AND (b.admit_date IS NULL OR b.discharge_date IS NULL)) AS n_bad_dates,
       count(*) FILTER (is_kept AND los_days_recorded <> los_days_calculated) AS n_los_mismatch,
       count(*) FILTER (is_kept AND age_valid = 0) AS n_bad_age,
       count(*) FILTER (is_kept AND zip_valid = 0) AS n_bad_zip,
       count(*) FILTER (is_kept AND age_valid = 1 AND zip_valid = 1
                        AND coalesce(los_days_recorded, los_days_calculated) = los_days_calculated) AS n_sound,
       n_sound / n_rows AS sound_share
FROM cleaned_bills b JOIN hospital_discharges USING (row_no)
GROUP BY 1, 2
