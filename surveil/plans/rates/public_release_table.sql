-- uses: master_incidence
SELECT county_fips, year, condition_name,
       CASE WHEN m.case_count < 5 THEN 'small' WHEN n_small = 1 AND place = 2 THEN 'complement' ELSE 'shown' END AS status,
       CASE WHEN status = 'shown' THEN m.case_count END AS case_count, population_total,
       CASE WHEN status = 'shown' THEN incidence_rate_100k END AS incidence_rate_100k
FROM (
    SELECT *, count(*) FILTER (case_count < 5) OVER (PARTITION BY county_fips, year) AS n_small,
           row_number() OVER (PARTITION BY county_fips, year ORDER BY case_count, condition_name) AS place
    FROM master_incidence
    WHERE case_count > 0
) m
