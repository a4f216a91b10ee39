-- The crosswalk under the form in which diagnosis codes are compared.
SELECT replace(upper(regexp_replace(icd10_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '.', '') AS code,
       min(condition_name) AS coded_condition
FROM condition_crosswalk
GROUP BY 1
