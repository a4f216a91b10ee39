-- uses: counted_cases, stratum_populations
WITH members AS (
    SELECT county_fips, year, condition_name,
           unnest([nullif(lower(sex), 'unknown'),
                   CASE WHEN patient_age < 0 THEN NULL WHEN patient_age < 18 THEN 'under18'
                        WHEN patient_age < 65 THEN '18to64' WHEN patient_age <= 120 THEN '65plus' END]) AS stratum
    FROM counted_cases
)
SELECT county_fips, year, condition_name, stratum, count(*) AS case_count, population,
       CASE WHEN population > 0 THEN count(*) / population * 1e5 END AS rate_100k
FROM members LEFT JOIN stratum_populations USING (county_fips, year, stratum)
WHERE stratum IS NOT NULL
GROUP BY county_fips, year, condition_name, stratum, population
