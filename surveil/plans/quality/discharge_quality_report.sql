-- uses: ingest_discharges, parsed_bills
WITH counted AS (
    SELECT unnest([
        ('Duplicate MRN + admit_date', count(*) - count(s.row_no), 'Removed; keep first occurrence', true),
        ('Invalid age (< 0 or > 120; includes sentinels 999, -1)',
         count(s.row_no) FILTER (patient_age_number NOT BETWEEN 0 AND 120), 'Set to NULL', true),
        ('Non-standard sex codes', count(s.row_no) FILTER (sex IS DISTINCT FROM trimmed_patient_sex),
         'Standardized to Male/Female/Unknown via mapping', true),
        ('Invalid ZIP codes (00000 or non-numeric)', count(*) FILTER (zip_valid = 0), 'Flag zip_valid=0; retain original value', true),
        ('Unparseable admit_date', count(s.row_no) - count(s.admit_date), 'Set to NULL', false),
        ('Unparseable discharge_date', count(s.row_no) - count(s.discharge_date), 'Set to NULL', false),
        ('LOS mismatch (calculated vs. recorded)', count(*) FILTER (los_days_recorded <> los_days_calculated),
         'Use calculated LOS; flag for review', false)
    ]) AS finding
    FROM parsed_bills b LEFT JOIN ingest_discharges s ON s.row_no = b.row_no
)
SELECT 'hospital_discharge' AS dataset, finding[1] AS "check", finding[2] AS n_affected, finding[3] AS action
FROM counted
WHERE finding[4] OR finding[2] > 0
