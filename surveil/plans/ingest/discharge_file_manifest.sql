-- uses: judged_lines
SELECT file_name, header_ok, count(*) - 1 AS n_lines,
       count(*) FILTER (header_ok AND NOT is_first AND well_formed) AS n_loaded,
       count(*) FILTER (header_ok AND content = '') AS n_empty,
       count(*) FILTER (header_ok AND content <> '' AND NOT well_formed) AS n_malformed,
       count(*) FILTER (NOT header_ok AND NOT is_first) AS n_rejected
FROM judged_lines
GROUP BY ALL
