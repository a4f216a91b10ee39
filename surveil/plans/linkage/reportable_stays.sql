-- uses: ingest_discharges, parsed_bills, coded_conditions
SELECT s.*, coalesce(by_primary.coded_condition, by_secondary.coded_condition) AS condition_name
FROM ingest_discharges s
JOIN parsed_bills USING (row_no)
LEFT JOIN coded_conditions by_primary ON by_primary.code = replace(upper(trimmed_primary_dx_icd10), '.', '')
LEFT JOIN coded_conditions by_secondary ON by_secondary.code = replace(upper(trimmed_secondary_dx_icd10), '.', '')
WHERE condition_name IS NOT NULL
