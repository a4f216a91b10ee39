-- uses: ingest_discharges, parsed_bills, ingest_registry, parsed_reports
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'hospital_discharge' AS dataset, 'patient_sex' AS field, patient_sex AS raw_value, sex AS clean_value
    FROM parsed_bills JOIN ingest_discharges USING (row_no)
    UNION ALL
    SELECT 'reportable_disease_registry', unnest(['patient_sex', 'condition_name', 'county_fips', 'hospitalized', 'died']),
           unnest([r.patient_sex, r.condition_name, r.county_fips, r.hospitalized, r.died]),
           unnest([c.sex, c.condition_name, c.county_fips, hospitalized_bin::VARCHAR, died_bin::VARCHAR])
    FROM parsed_reports r JOIN ingest_registry c USING (row_no)
)
GROUP BY ALL
