-- uses: master_incidence
SELECT year, condition_name, sum(case_count)::BIGINT AS case_count FROM master_incidence GROUP BY ALL
