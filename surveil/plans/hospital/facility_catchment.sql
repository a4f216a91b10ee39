-- uses: ingest_discharges, populated_counties
WITH flows AS (
    SELECT facility_id, year, p.county_fips, population_total, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY p.county_fips, year) AS share
    FROM ingest_discharges s JOIN populated_counties p ON p.county_fips = s.county_fips AND year = admit_year
    WHERE facility_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT facility_id, year, sum(n)::BIGINT AS n_stays, count(*) AS n_counties, first(county_fips ORDER BY n DESC, county_fips) AS main_county,
       sum(share * population_total) AS catchment_population, n_stays / catchment_population * 1e5 AS stays_per_100k
FROM flows
GROUP BY facility_id, year
