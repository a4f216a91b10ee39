-- uses: reportable_stays, ingest_registry
SELECT row_no, mrn, facility_id, county_fips, admit_date, condition_name
FROM reportable_stays s
ANTI JOIN ingest_registry r
     ON r.condition_name = s.condition_name AND r.county_fips = s.county_fips AND r.sex = s.sex
        AND abs(r.patient_age - s.patient_age) <= 1 AND r.report_date - s.admit_date BETWEEN -3 AND 14
WHERE county_fips IS NOT NULL AND patient_age IS NOT NULL AND admit_date IS NOT NULL
