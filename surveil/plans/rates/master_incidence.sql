-- uses: ingest_registry, load_denominators
WITH cells AS (
    SELECT county_fips, report_year AS year, condition_name, count(case_id) AS case_count,
           coalesce(sum(hospitalized_bin), 0)::DOUBLE AS hospitalized_n, count(*) - count(hospitalized_bin) AS hospitalized_unk,
           coalesce(sum(died_bin), 0)::DOUBLE AS died_n, count(*) - count(died_bin) AS died_unk,
           sum(is_outbreak_case)::BIGINT AS outbreak_cases
    FROM ingest_registry
    WHERE county_fips IS NOT NULL AND report_year IS NOT NULL AND condition_name IS NOT NULL
    GROUP BY ALL
)
SELECT cells.*, population_total,
       round_even(case_count / nullif(population_total, 0) * 1e5 * 1e2, 0) / 1e2 AS incidence_rate_100k,
       round_even(hospitalized_n / nullif(case_count, 0) * 1e2 * 1e1, 0) / 1e1 AS hospitalized_pct,
       round_even(died_n / nullif(case_count, 0) * 1e2 * 1e2, 0) / 1e2 AS case_fatality_pct
FROM cells LEFT JOIN load_denominators USING (county_fips, year)
