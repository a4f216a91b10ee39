-- uses: parsed_bills
WITH gaps AS (
    SELECT facility_id, received_at::DATE AS day, max(day) OVER () AS today,
           lead(day) OVER (PARTITION BY facility_id ORDER BY received_at) AS next_day,
           greatest(coalesce(next_day - 1, today) - day, 0) AS gap
    FROM parsed_bills
)
SELECT facility_id, count(*) AS n_bills, first(day + 1 ORDER BY gap DESC, day DESC) FILTER (gap > 0) AS silent_from,
       max(gap)::INT AS silent_days, max(gap) * count(*) / (max(today) - min(day) + 1 - max(gap)) AS bills_expected,
       coalesce(silent_from > max(day), false) AS still_silent, max(day) AS last_delivery
FROM gaps
WHERE facility_id IS NOT NULL
GROUP BY facility_id
