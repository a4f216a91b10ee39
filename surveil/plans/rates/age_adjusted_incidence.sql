-- uses: incidence_by_sex_and_age, stratum_populations
WITH bands AS (
    SELECT county_fips, year, stratum, population_total,
           sum(population) OVER (PARTITION BY stratum) / sum(population) OVER () AS weight
    FROM stratum_populations
    WHERE has_all_bands AND stratum NOT IN ('male', 'female')
)
SELECT county_fips, year, condition_name, sum(s.case_count)::BIGINT AS case_count,
       sum(s.case_count) / population_total * 1e5 AS crude_rate_100k,
       1e5 * sum(weight * s.case_count / population) AS adjusted_rate_100k,
       1e5 * sqrt(sum(s.case_count * pow(weight / population, 2))) AS standard_error
FROM incidence_by_sex_and_age s JOIN bands USING (county_fips, year, stratum)
GROUP BY county_fips, year, condition_name, population_total
