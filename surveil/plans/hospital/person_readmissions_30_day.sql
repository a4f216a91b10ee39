-- uses: usable_stays, resolve_patient_identities
WITH stays AS (
    SELECT mrn, person_mrn, admit_date, discharge_date FROM usable_stays JOIN resolve_patient_identities USING (mrn)
), followed AS (
    SELECT discharge_date,
           (SELECT bool_or(later.mrn = s.mrn) FROM stays later
            WHERE later.person_mrn = s.person_mrn AND later.admit_date - s.discharge_date BETWEEN 2 AND 30) AS under_same_number
    FROM stays s
)
SELECT year(discharge_date)::INT AS year, count(*) AS n_stays, count(*) FILTER (under_same_number) AS readmitted_by_number,
       count(under_same_number) AS readmitted_by_person
FROM followed
GROUP BY 1
