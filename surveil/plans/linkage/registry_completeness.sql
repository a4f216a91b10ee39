-- uses: link_cases_to_stays
WITH counts AS (
    SELECT condition_name,
           (SELECT count(*) FROM first_cases c WHERE c.condition_name = x.condition_name AND hospitalized_bin = 1
                AND county_fips IS NOT NULL AND patient_age IS NOT NULL AND report_date IS NOT NULL) AS n_cases,
           (SELECT count(*) FROM reportable_stays s WHERE s.condition_name = x.condition_name
                AND county_fips IS NOT NULL AND patient_age IS NOT NULL AND admit_date IS NOT NULL) AS n_stays,
           (SELECT count(discharge_row_no) FROM link_cases_to_stays JOIN first_cases c USING (case_id)
            WHERE c.condition_name = x.condition_name) AS n_linked
    FROM (SELECT DISTINCT condition_name FROM condition_crosswalk) x
)
SELECT *, (n_cases + 1) * (n_stays + 1) / (n_linked + 1) - 1 AS estimated_total,
       n_cases / nullif(estimated_total, 0) AS registry_share, n_stays / nullif(estimated_total, 0) AS hospital_share
FROM counts
