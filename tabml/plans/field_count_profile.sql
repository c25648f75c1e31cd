WITH body AS (SELECT line FROM incident_lines WHERE NOT starts_with(line, 'Dates'))
SELECT 'raw' AS stage, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, count(*) AS lines FROM body GROUP BY 2
UNION ALL
SELECT 'masked', CAST(len(string_split(array_to_string(list_transform(string_split(line, '"'), lambda s, j: CASE WHEN j % 2 = 0 AND j <= len(string_split(line, '"')) - 1 THEN replace(s, ',', '__OR__') WHEN j % 2 = 0 THEN '"' || s ELSE s END), ''), ',')) AS INTEGER), count(*) FROM body GROUP BY 2
