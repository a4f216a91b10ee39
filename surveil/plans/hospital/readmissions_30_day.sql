-- uses: usable_stays
SELECT facility_id, year(discharge_date)::INT AS year, count(*) AS n_stays, count(*) FILTER (readmitted) AS n_readmitted,
       n_readmitted / n_stays * 100 AS readmission_pct
FROM (
    SELECT *, EXISTS (FROM usable_stays later WHERE later.mrn = s.mrn AND later.admit_date - s.discharge_date BETWEEN 2 AND 30) AS readmitted
    FROM usable_stays s
)
GROUP BY 1, 2
