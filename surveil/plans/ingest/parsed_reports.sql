-- Every case report with its texts (missing tokens as null), their trimmed forms, and what they read as.
-- uses: missing_tokens
WITH texts AS (
    SELECT row_no, received_at,
           CASE WHEN NOT list_contains(tokens, COLUMNS(r.* EXCLUDE (row_no, received_at)))
                THEN COLUMNS(r.* EXCLUDE (row_no, received_at)) END
    FROM disease_registry r, missing_tokens
), trimmed AS (
    SELECT *, regexp_replace(COLUMNS(* EXCLUDE (row_no, received_at)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS "trimmed_\0"
    FROM texts
)
SELECT *,
       CASE WHEN contains(trimmed_report_date, '0000') THEN NULL
            WHEN regexp_full_match(trimmed_report_date, '\d{4}-\d\d?-\d\d?') THEN try_strptime(trimmed_report_date, '%Y-%m-%d')
            WHEN regexp_full_match(trimmed_report_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(trimmed_report_date, '%m/%d/%Y')
            WHEN regexp_full_match(trimmed_report_date, '\d\d?-\d\d?-\d{4}') THEN try_strptime(trimmed_report_date, '%d-%m-%Y')
       END::DATE AS report_day,
       CASE WHEN regexp_full_match(trimmed_patient_age, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(trimmed_patient_age AS DOUBLE))
            THEN try_cast(trimmed_patient_age AS DOUBLE) END AS age,
       nullif(array_to_string(list_transform(regexp_extract_all(trimmed_condition_name, '\pL+|\PL+'),
                                             lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS titled_condition
FROM trimmed
