-- uses: run_entries, audit_stage_runs
WITH findings AS (
    SELECT log_name, line_no, r.stage, rows_loaded, regexp_extract(message, '(?s)^DQ \| (.*): (\d+) rows → ', 1) AS "check",
           try_cast(regexp_extract(message, '(?s)^DQ \| (.*): (\d+) rows → ', 2) AS BIGINT) AS n_affected
    FROM run_entries JOIN audit_stage_runs r USING (log_name, start_line)
    WHERE rows_loaded > 0 AND regexp_matches(message, '(?s)^DQ \| .*: \d+ rows → ')
), history AS (
    SELECT *, sum(n_affected) OVER recent AS affected_before, sum(rows_loaded) OVER recent AS loaded_before
    FROM findings
    WINDOW recent AS (PARTITION BY log_name, stage, "check" ORDER BY line_no ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT log_name, line_no, stage, "check", n_affected, n_affected / rows_loaded AS share,
       affected_before / loaded_before AS baseline_share,
       coalesce(n_affected * loaded_before > 2 * affected_before * rows_loaded, false) AS drifted
FROM history
