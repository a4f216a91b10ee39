-- uses: parsed_bills
SELECT replace(upper(trimmed_primary_dx_icd10), '.', '') AS primary_code,
       replace(upper(trimmed_secondary_dx_icd10), '.', '') AS secondary_code, count(*) AS stays_estimate
FROM parsed_bills
WHERE row_no = kept_row_no AND primary_code <> '' AND secondary_code <> ''
GROUP BY 1, 2
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
