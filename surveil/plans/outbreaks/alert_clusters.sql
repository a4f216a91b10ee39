-- uses: weekly_excess_alerts
WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (ORDER BY condition_name, week_start, county_fips) AS id FROM weekly_excess_alerts
), touching AS (
    SELECT a.id AS here, b.id AS there
    FROM alerts a JOIN alerts b ON a.condition_name = b.condition_name AND abs(a.week_start - b.week_start) <= 7
    WHERE a.county_fips = b.county_fips
          OR EXISTS (FROM county_neighbors n WHERE n.county_fips = a.county_fips AND n.neighbor_fips = b.county_fips)
          OR EXISTS (FROM county_neighbors n WHERE n.county_fips = b.county_fips AND n.neighbor_fips = a.county_fips)
), reached(id, other) AS (
    SELECT id, id FROM alerts
    UNION
    SELECT id, there FROM reached JOIN touching ON here = other
)
SELECT condition_name, min(week_start) AS first_week, arg_min(county_fips, id) AS first_county, max(week_start) AS last_week,
       count(*) AS n_alerts, count(DISTINCT county_fips) AS n_counties, sum(case_count)::BIGINT AS total_cases
FROM alerts JOIN (SELECT id, min(other) AS cluster FROM reached GROUP BY id) USING (id)
GROUP BY condition_name, cluster
