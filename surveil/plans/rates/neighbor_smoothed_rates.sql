-- uses: listed_grid
WITH pools AS (
    SELECT county_fips, neighbor_fips FROM county_neighbors UNION SELECT county_fips, county_fips FROM listed_grid
)
SELECT own.county_fips, own.year, own.condition_name, own.case_count, count(*) AS n_counties,
       sum(other.case_count)::BIGINT AS pooled_cases, sum(other.population_total)::BIGINT AS pooled_population,
       pooled_cases / pooled_population * 1e5 AS smoothed_rate_100k
FROM listed_grid own
JOIN pools USING (county_fips)
JOIN listed_grid other ON other.county_fips = neighbor_fips AND other.year = own.year AND other.condition_name = own.condition_name
GROUP BY 1, 2, 3, 4
