-- uses: usable_stays
WITH marked AS (
    SELECT *, coalesce(admit_date > 1 + max(discharge_date) OVER (
        PARTITION BY mrn ORDER BY admit_date, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM usable_stays
)
SELECT mrn, min(admit_date) AS start_date, max(discharge_date) AS end_date, count(*) AS n_stays,
       count(DISTINCT facility_id) AS n_facilities, first(primary_dx_icd10 ORDER BY admit_date, row_no) AS primary_dx_icd10
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY mrn ORDER BY admit_date, row_no) AS episode FROM marked)
GROUP BY mrn, episode
