-- uses: reportable_stays, master_incidence, populated_counties
WITH hospital AS (
    SELECT county_fips, admit_year AS year, condition_name, count(*) AS stays
    FROM reportable_stays
    WHERE county_fips IS NOT NULL AND admit_year IS NOT NULL
    GROUP BY ALL
), both_sources AS (
    SELECT county_fips, year, condition_name, coalesce(stays, 0) AS hospital_stays, coalesce(case_count, 0) AS registry_cases,
           coalesce(hospitalized_n, 0)::BIGINT AS registry_hospitalized
    FROM hospital FULL JOIN master_incidence USING (county_fips, year, condition_name)
)
SELECT b.*, hospital_stays / population_total * 1e5 AS stay_rate_100k, registry_cases / population_total * 1e5 AS case_rate_100k,
       hospital_stays / nullif(registry_hospitalized, 0) AS stay_ratio
FROM both_sources b LEFT JOIN populated_counties USING (county_fips, year)
WHERE condition_name IN (SELECT condition_name FROM condition_crosswalk)
