-- uses: first_cases, reportable_stays
WITH pairs AS (
    SELECT c.row_no AS case_row, s.row_no AS stay_row, abs(c.patient_age - s.patient_age) AS age_gap,
           (report_date - admit_date)::INT AS lag
    FROM first_cases c JOIN reportable_stays s USING (condition_name, county_fips, sex)
    WHERE hospitalized_bin = 1 AND age_gap <= 1 AND lag BETWEEN -3 AND 14
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY case_row ORDER BY age_gap, abs(lag), stay_row) = 1
              AND row_number() OVER (PARTITION BY stay_row ORDER BY age_gap, abs(lag), case_row) = 1 AS linked
    FROM pairs
)
SELECT case_id, row_no AS registry_row_no, count(stay_row) AS n_candidates,
       max(stay_row) FILTER (linked) AS discharge_row_no, max(lag) FILTER (linked) AS lag_days
FROM first_cases LEFT JOIN judged ON case_row = row_no
WHERE hospitalized_bin = 1
GROUP BY ALL
