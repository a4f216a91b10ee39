-- uses: master_incidence
SELECT row_number() OVER (ORDER BY min(year), condition_name)::INT AS position, condition_name,
       min(year) AS first_year, max(year) AS last_year, sum(case_count)::BIGINT AS total_cases
FROM master_incidence
GROUP BY condition_name
