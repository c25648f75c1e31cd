SELECT file, line_no, array_to_string(list_transform(string_split(line, '"'), lambda s, j: CASE WHEN j % 2 = 0 AND j <= len(string_split(line, '"')) - 1 THEN replace(s, ',', '__OR__') WHEN j % 2 = 0 THEN '"' || s ELSE s END), '') AS masked
FROM incident_lines
