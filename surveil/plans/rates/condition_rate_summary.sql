-- uses: study_period_incidence
SELECT condition, sum(case_count)::BIGINT AS total_cases, avg(incidence_rate_per_100k) AS mean_rate,
       min(incidence_rate_per_100k) AS min_rate, max(incidence_rate_per_100k) AS max_rate,
       avg(pct_hospitalized) AS mean_pct_hospitalized
FROM study_period_incidence
GROUP BY ALL
