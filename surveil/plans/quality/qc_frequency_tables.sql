-- uses: ingest_discharges_lenient, ingest_registry_flagged
WITH levels AS (
    SELECT 'hospital_discharge' AS dataset, unnest(['sex', 'zip_valid']) AS variable, unnest([sex, zip_valid::VARCHAR]) AS value
    FROM ingest_discharges_lenient
    UNION ALL
    SELECT 'reportable_disease_registry', unnest(['date_parse_error', 'fips_valid', 'condition_clean']),
           unnest([date_parse_error::VARCHAR, fips_valid::VARCHAR, condition_clean])
    FROM ingest_registry_flagged
)
SELECT *, 100 * frequency / sum(frequency) OVER whole AS percent, (sum(frequency) OVER so_far)::BIGINT AS cumulative_frequency,
       100 * sum(frequency) OVER so_far / sum(frequency) OVER whole AS cumulative_percent
FROM (SELECT *, count(*) AS frequency FROM levels GROUP BY ALL)
WINDOW whole AS (PARTITION BY dataset, variable), so_far AS (PARTITION BY dataset, variable ORDER BY value NULLS FIRST)
