-- uses: first_cases, missing_tokens
WITH effects AS (
    SELECT case_id, count(DISTINCT update_id) AS n_updates, last(change_type ORDER BY updated_at, update_id) AS last_change,
           last(hospitalized ORDER BY updated_at, update_id)
               FILTER (change_type = 'amend' AND NOT list_contains(tokens, hospitalized)) AS hospitalized,
           last(died ORDER BY updated_at, update_id)
               FILTER (change_type = 'amend' AND NOT list_contains(tokens, died)) AS died,
           last(outbreak_id ORDER BY updated_at, update_id)
               FILTER (change_type = 'amend' AND NOT list_contains(tokens, outbreak_id)) AS outbreak_id
    FROM case_updates, missing_tokens
    WHERE change_type IN ('amend', 'retract')
    GROUP BY case_id
), amended AS (
    SELECT c.* REPLACE (coalesce(e.hospitalized, c.hospitalized) AS hospitalized, coalesce(e.died, c.died) AS died,
                        coalesce(e.outbreak_id, c.outbreak_id) AS outbreak_id),
           coalesce(n_updates, 0) AS n_updates
    FROM first_cases c LEFT JOIN effects e USING (case_id)
    WHERE last_change IS DISTINCT FROM 'retract'
)
SELECT * REPLACE ((outbreak_id IS NOT NULL)::INT AS is_outbreak_case,
                  CASE hospitalized WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS hospitalized_bin,
                  CASE died WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS died_bin)
FROM amended
