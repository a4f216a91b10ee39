-- uses: study_period_incidence
SELECT condition, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM (SELECT condition, incidence_rate_per_100k, case_count::DOUBLE AS case_count FROM study_period_incidence)
     UNPIVOT INCLUDE NULLS (value FOR variable IN (incidence_rate_per_100k, case_count))
WHERE condition IS NOT NULL
GROUP BY ALL
