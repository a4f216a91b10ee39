-- Every discharge record with its texts (missing tokens as null), their trimmed forms, and what they read as.
-- uses: missing_tokens
WITH texts AS (
    SELECT row_no, received_at,
           CASE WHEN NOT list_contains(tokens, COLUMNS(d.* EXCLUDE (row_no, received_at)))
                THEN COLUMNS(d.* EXCLUDE (row_no, received_at)) END
    FROM hospital_discharges d, missing_tokens
), trimmed AS (
    SELECT *, regexp_replace(COLUMNS(* EXCLUDE (row_no, received_at)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS "trimmed_\0"
    FROM texts
)
SELECT *,
       CASE WHEN regexp_full_match(COLUMNS('trimmed_(.*)_date'), '\d{4}-\d\d?-\d\d?') AND COLUMNS('trimmed_(.*)_date') >= '0001'
            THEN try_strptime(COLUMNS('trimmed_(.*)_date'), '%Y-%m-%d')::DATE END AS "\1_day",
       CASE WHEN regexp_full_match(COLUMNS('trimmed_(los_days|patient_age)'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(COLUMNS('trimmed_(los_days|patient_age)') AS DOUBLE))
            THEN try_cast(COLUMNS('trimmed_(los_days|patient_age)') AS DOUBLE) END AS "\1_number",
       min(row_no) OVER stay AS kept_row_no,
       count(*) OVER stay AS n_copies
FROM trimmed
WINDOW stay AS (PARTITION BY mrn, admit_date)
