-- uses: missing_tokens
WITH fields AS (
    SELECT 'hospital_discharge' AS dataset, row_no, field, value
    FROM (FROM hospital_discharges UNION ALL BY NAME SELECT NULL AS row_no)
         UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_no, received_at))))
    UNION ALL
    SELECT 'reportable_disease_registry', row_no, field, value
    FROM (FROM disease_registry UNION ALL BY NAME SELECT NULL AS row_no)
         UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_no, received_at))))
)
SELECT dataset, field, count(row_no) - count(value) AS n_null, count(*) FILTER (is_token) AS n_token,
       count(*) FILTER (NOT is_token) AS n_present, count(DISTINCT value) FILTER (NOT is_token) AS n_distinct,
       (max(length(value)) FILTER (NOT is_token))::INT AS max_length
FROM (SELECT fields.*, list_contains(tokens, value) AS is_token FROM fields, missing_tokens)
GROUP BY ALL
