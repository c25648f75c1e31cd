WITH kept AS (
    SELECT file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM pixel_test_lines
    WHERE NOT starts_with(line, 'pixel') AND len(string_split(regexp_replace(line, ',+$', ''), ',')) = 784
)
SELECT file, line_no, row_number() OVER (ORDER BY file, line_no) - 1 AS id FROM kept
