-- uses: ingest_discharges, missing_tokens
WITH RECURSIVE numbers AS (
    SELECT mrn, sum(is_stay) AS n_stays
    FROM (SELECT mrn, 1 AS is_stay FROM ingest_discharges UNION ALL SELECT unnest([mrn, other_mrn]), 0 FROM mrn_merges), missing_tokens
    WHERE mrn <> 'MRN0000000000' AND NOT list_contains(tokens, mrn)
    GROUP BY mrn
), links AS (
    SELECT unnest([mrn, other_mrn]) AS here, unnest([other_mrn, mrn]) AS there
    FROM mrn_merges
    WHERE mrn IN (SELECT mrn FROM numbers) AND other_mrn IN (SELECT mrn FROM numbers)
), reached(mrn, other) AS (
    SELECT mrn, mrn FROM numbers
    UNION
    SELECT mrn, there FROM reached JOIN links ON here = other
)
SELECT mrn, person_mrn, count(*) OVER person AS n_numbers, (sum(n_stays) OVER person)::BIGINT AS person_stays
FROM (SELECT mrn, min(other) AS person_mrn FROM reached GROUP BY mrn) JOIN numbers USING (mrn)
WINDOW person AS (PARTITION BY person_mrn)
