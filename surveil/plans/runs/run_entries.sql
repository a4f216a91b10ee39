-- The log entries that lie within a stage run, with the run's first and last line and its stage.
WITH entries AS (
    SELECT log_name, line_no, try_strptime(left(line_text, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
           unnest(regexp_extract(line_text, '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} +([A-Z]+) +(.*)', ['level', 'message']))
    FROM run_log_lines
    WHERE line_text NOT LIKE '0000%'
), opened AS (
    SELECT e.*, s.line_no AS start_line, s.message[8:] AS stage
    FROM (FROM entries WHERE logged_at IS NOT NULL AND level <> '') e
    ASOF JOIN (FROM entries WHERE logged_at IS NOT NULL AND message LIKE 'START: %') s
         ON s.log_name = e.log_name AND e.line_no >= s.line_no
)
SELECT *, min(line_no) FILTER (message = 'END: ' || stage) OVER (PARTITION BY log_name, start_line) AS end_line
FROM opened
QUALIFY line_no <= coalesce(end_line, line_no)
