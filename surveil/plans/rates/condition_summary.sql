-- uses: master_incidence
WITH totals AS (
    SELECT condition_name, sum(case_count)::BIGINT AS total_cases, sum(hospitalized_n) AS total_hospitalized,
           sum(died_n) AS total_deaths, count(*) AS n_county_years,
           sum((incidence_rate_100k * 100)::BIGINT) AS hundredths, nullif(count(incidence_rate_100k), 0) AS n_rates
    FROM master_incidence
    GROUP BY ALL
), divided AS (
    SELECT *, abs(hundredths) // n_rates AS quotient, abs(hundredths) % n_rates AS remainder FROM totals
)
SELECT condition_name, total_cases, total_hospitalized, total_deaths, n_county_years,
       sign(hundredths) * (quotient + (2 * remainder > n_rates OR 2 * remainder = n_rates AND quotient % 2 = 1)::INT) / 1e2 AS mean_rate_100k,
       round_even(total_hospitalized / nullif(total_cases, 0) * 1e2 * 1e1, 0) / 1e1 AS hospitalization_rate,
       round_even(total_deaths / nullif(total_cases, 0) * 1e2 * 1e2, 0) / 1e2 AS case_fatality_rate
FROM divided
