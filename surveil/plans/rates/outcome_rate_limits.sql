-- uses: counted_cases
WITH counts AS (
    SELECT condition_name, outcome, count(*) AS n_cases, count(flag) AS n_known, count(*) FILTER (flag = 1) AS n_events,
           avg(flag) AS p, 1.96 * sqrt(p * (1 - p) / n_known + pow(0.98 / n_known, 2)) AS margin
    FROM (SELECT condition_name, unnest(['hospitalized', 'died']) AS outcome, unnest([hospitalized_bin, died_bin]) AS flag
          FROM counted_cases)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (p, margin), 100 * p AS pct_of_known,
       100 * (p + 1.96 * 0.98 / n_known - margin) / (1 + 1.96 * 1.96 / n_known) AS lower_95,
       100 * (p + 1.96 * 0.98 / n_known + margin) / (1 + 1.96 * 1.96 / n_known) AS upper_95,
       100 * n_events / n_cases AS pct_if_none, 100 * (n_events + n_cases - n_known) / n_cases AS pct_if_all
FROM counts
