-- uses: parsed_reports
WITH counts AS (
    SELECT count(*) - count(report_day) AS dates, count(*) FILTER (report_date LIKE '%/%') AS slashes, count(*) - count(age) AS ages,
           count(*) - count(*) FILTER (patient_sex IN ('Male', 'Female', 'Unknown')) AS sexes
    FROM parsed_reports
)
SELECT 'reportable_disease_registry' AS dataset,
       unnest(['Unparseable report_date', 'Non-ISO date formats (MM/DD/YYYY)', 'Missing patient_age',
               if(sexes > 0, 'Invalid sex values', 'Sex values')]) AS "check",
       unnest([dates, slashes, ages, sexes]) AS n_affected,
       unnest(['Set to NULL', 'Parsed and converted to ISO 8601', 'Retained as NULL; flagged',
               if(sexes > 0, 'Set to Unknown', 'All valid — no action')]) AS action
FROM counts
