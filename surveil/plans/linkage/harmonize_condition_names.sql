-- uses: parsed_reports, coded_conditions
WITH names AS (
    SELECT titled_condition AS name FROM parsed_reports UNION SELECT condition_name FROM condition_crosswalk
), alphabet AS (
    SELECT list_distinct(flatten(list(regexp_extract_all(lower(name), '(?s).')))) AS letters FROM names
), spelled AS (
    -- The edit distance counts bytes, so every character gets a one-byte stand-in first.
    SELECT name, array_to_string(list_transform(regexp_extract_all(lower(name), '(?s).'),
                                                lambda letter: chr(list_position(letters, letter))), '') AS spelling
    FROM names, alphabet
), nearest AS (
    SELECT a.name, first(b.name ORDER BY a.name <> b.name, levenshtein(a.spelling, b.spelling), b.name) AS listed
    FROM spelled a JOIN spelled b ON levenshtein(a.spelling, b.spelling) <= 2
    WHERE b.name IN (SELECT condition_name FROM condition_crosswalk)
    GROUP BY a.name
)
SELECT row_no, titled_condition AS condition_name, coalesce(listed, coded_condition) AS listed_condition,
       CASE WHEN listed = name THEN 'exact' WHEN listed IS NOT NULL THEN 'spelling'
            WHEN coded_condition IS NOT NULL THEN 'code' ELSE 'none' END AS method
FROM parsed_reports
LEFT JOIN nearest ON name = titled_condition
LEFT JOIN coded_conditions ON code = replace(upper(trimmed_icd10_code), '.', '')
