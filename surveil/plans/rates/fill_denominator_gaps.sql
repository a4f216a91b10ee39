-- uses: load_denominators, populated_counties
WITH grid AS (
    SELECT DISTINCT county_fips, unnest((SELECT list(DISTINCT year) FROM load_denominators)) AS y FROM load_denominators
), around AS (
    SELECT county_fips, y, max(population_total) FILTER (year = y) AS given, count(year) AS n_known, max(population_total) AS sole,
           list(year ORDER BY year DESC) FILTER (year < y) AS earlier, list(year ORDER BY year) FILTER (year > y) AS later
    FROM grid LEFT JOIN populated_counties USING (county_fips)
    GROUP BY ALL
), planned AS (
    SELECT *, CASE WHEN given IS NOT NULL THEN 'given' WHEN n_known = 0 THEN 'none' WHEN n_known = 1 THEN 'carried'
                   WHEN earlier[1] IS NOT NULL AND later[1] IS NOT NULL THEN 'interpolated' ELSE 'extrapolated' END AS method,
           CASE WHEN earlier[1] IS NULL THEN later[1] WHEN later[1] IS NULL THEN earlier[2] ELSE earlier[1] END AS year_a,
           CASE WHEN earlier[1] IS NULL THEN later[2] WHEN later[1] IS NULL THEN earlier[1] ELSE later[1] END AS year_b
    FROM around
)
SELECT p.county_fips, y AS year,
       CASE method WHEN 'given' THEN given WHEN 'carried' THEN sole
            ELSE a.population_total * pow(b.population_total / a.population_total, (y - year_a) / (year_b - year_a))
       END AS population_estimate,
       method
FROM planned p
LEFT JOIN populated_counties a ON a.county_fips = p.county_fips AND a.year = year_a
LEFT JOIN populated_counties b ON b.county_fips = p.county_fips AND b.year = year_b
