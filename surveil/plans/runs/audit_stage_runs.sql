-- uses: run_entries
SELECT *, NOT lag(completed, 1, true) OVER (PARTITION BY log_name ORDER BY start_line) AS after_failure
FROM (
    SELECT log_name, start_line, stage, arg_min(logged_at, line_no) AS started_at, end_line IS NOT NULL AS completed,
           epoch_ms(max(logged_at) FILTER (line_no = end_line)) - epoch_ms(started_at) AS duration_ms,
           try_cast(replace(split_part(arg_min(message, line_no) FILTER (regexp_matches(message, '^Loaded ,*\d[\d,]* raw rows')),
                                       ' ', 2), ',', '') AS BIGINT) AS rows_loaded,
           count(*) FILTER (level IN ('WARNING', 'ERROR')) AS n_problems
    FROM run_entries
    GROUP BY log_name, start_line, stage, end_line
)
