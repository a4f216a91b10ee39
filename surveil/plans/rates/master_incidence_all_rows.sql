-- uses: ingest_registry, load_denominators
WITH cells AS (
    SELECT county_fips, report_year AS year, condition_name, count(*) AS case_count,
           coalesce(sum(hospitalized_bin), 0)::DOUBLE AS hospitalized_n, coalesce(sum(died_bin), 0)::DOUBLE AS died_n,
           sum(is_outbreak_case)::BIGINT AS outbreak_cases
    FROM ingest_registry
    WHERE report_year IS NOT NULL
    GROUP BY ALL
)
SELECT cells.*, population_total,
       round_even(case_count / nullif(population_total, 0) * 1e5 * 1e2, 0) / 1e2 AS incidence_rate_100k,
       round_even(hospitalized_n / case_count * 1e2 * 1e1, 0) / 1e1 AS hospitalized_pct,
       round_even(died_n / case_count * 1e2 * 1e2, 0) / 1e2 AS case_fatality_pct
FROM cells LEFT JOIN load_denominators USING (county_fips, year)
