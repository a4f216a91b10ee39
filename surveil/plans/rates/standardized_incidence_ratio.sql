-- uses: incidence_by_sex_and_age, stratum_populations
WITH bands AS (
    SELECT county_fips, year, stratum, population,
           unnest((SELECT list(DISTINCT condition_name) FROM condition_crosswalk)) AS condition_name
    FROM stratum_populations
    WHERE has_all_bands AND stratum NOT IN ('male', 'female')
), predicted AS (
    SELECT county_fips, condition_name, coalesce(case_count, 0) AS cases,
           b.population * coalesce(sum(case_count) OVER overall, 0) / sum(b.population) OVER overall AS predicted_cases
    FROM bands b LEFT JOIN incidence_by_sex_and_age USING (county_fips, year, stratum, condition_name)
    WINDOW overall AS (PARTITION BY condition_name, year, stratum)
), totals AS (
    SELECT county_fips, condition_name, sum(cases)::BIGINT AS observed, sum(predicted_cases) AS expected FROM predicted GROUP BY ALL
)
SELECT *, observed / nullif(expected, 0) AS ratio,
       if(observed = 0, 0, observed * pow(1 - 1 / (9 * observed) - 1.96 / (3 * sqrt(observed)), 3)) / nullif(expected, 0) AS lower_95,
       (observed + 1) * pow(1 - 1 / (9 * (observed + 1)) + 1.96 / (3 * sqrt(observed + 1)), 3) / nullif(expected, 0) AS upper_95
FROM totals
