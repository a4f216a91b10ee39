-- uses: ingest_discharges, load_denominators
SELECT s.county_fips, admit_year AS year, icd10_chapter, count(*) AS n_stays,
       avg(los_days_calculated) FILTER (los_days_calculated >= 0) AS mean_los_days, population_total,
       CASE WHEN population_total > 0 THEN count(*) / population_total * 1e5 END AS stays_per_100k
FROM ingest_discharges s LEFT JOIN load_denominators d ON d.county_fips = s.county_fips AND d.year = admit_year
WHERE s.county_fips IS NOT NULL AND admit_year IS NOT NULL
GROUP BY s.county_fips, admit_year, icd10_chapter, population_total
