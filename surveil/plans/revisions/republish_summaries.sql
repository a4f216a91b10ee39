-- uses: master_incidence, restate_incidence
WITH cells AS (
    SELECT 'first' AS edition, county_fips, year, condition_name, population_total, case_count AS cases,
           hospitalized_n AS hospitalized, died_n AS died, incidence_rate_100k AS rate
    FROM master_incidence
    UNION ALL
    SELECT 'corrected', county_fips, year, condition_name, population_total, coalesce(new_case_count, case_count),
           coalesce(new_hospitalized_n, hospitalized_n), coalesce(new_died_n, died_n), coalesce(new_rate_100k, incidence_rate_100k)
    FROM master_incidence LEFT JOIN restate_incidence USING (county_fips, year, condition_name)
    WHERE change IS DISTINCT FROM 'deleted'
), totals AS (
    SELECT edition, county_fips, year, condition_name, sum(cases)::DOUBLE AS cases, sum(hospitalized) AS hospitalized,
           sum(died) AS died, max(population_total) AS population, count(*) AS n_cells,
           round_even(sum((rate * 100)::BIGINT) / count(rate), 0) / 1e2 AS mean_rate
    FROM cells
    GROUP BY edition, GROUPING SETS ((county_fips, year), (condition_name), (year, condition_name))
), figures AS (
    SELECT *, if(condition_name IS NULL, 'county_year_rates', if(year IS NULL, 'condition_summary', 'annual_case_trend')) AS summary,
           CASE summary
           WHEN 'county_year_rates' THEN MAP {
               'total_cases': cases, 'population_total': population, 'total_hospitalized': hospitalized, 'total_deaths': died,
               'all_condition_rate_100k': round_even(cases / nullif(population, 0) * 1e5 * 1e2, 0) / 1e2}
           WHEN 'condition_summary' THEN MAP {
               'total_cases': cases, 'total_hospitalized': hospitalized, 'total_deaths': died, 'n_county_years': n_cells,
               'mean_rate_100k': mean_rate,
               'hospitalization_rate': round_even(hospitalized / nullif(cases, 0) * 1e2 * 1e1, 0) / 1e1,
               'case_fatality_rate': round_even(died / nullif(cases, 0) * 1e2 * 1e2, 0) / 1e2}
           ELSE MAP {'case_count': cases} END AS measures
    FROM totals
)
SELECT edition, summary, county_fips, year, condition_name,
       unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS value
FROM figures
