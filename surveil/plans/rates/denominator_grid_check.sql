WITH padded AS (
    SELECT repeat('0', 5 - length(county_fips)) || county_fips AS county_fips, year, population_total, 1 AS present
    FROM population_denominators
), grid AS (
    SELECT DISTINCT county_fips, unnest((SELECT list(DISTINCT year) FROM padded)) AS year FROM padded
)
SELECT county_fips, year, count(present) AS source_rows, count(DISTINCT population_total) AS n_totals,
       CASE WHEN source_rows = 0 THEN 'missing' WHEN n_totals > 1 THEN 'conflicting' WHEN source_rows > 1 THEN 'repeated'
            WHEN coalesce(max(population_total), 0) <= 0 THEN 'unusable' ELSE 'ok' END AS status
FROM grid LEFT JOIN padded USING (county_fips, year)
GROUP BY county_fips, year
