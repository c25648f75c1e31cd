WITH body AS (
    SELECT string_split(replace(replace(replace(replace(replace(replace(replace(line, 'Monday', '__DOW__'), 'Tuesday', '__DOW__'), 'Wednesday', '__DOW__'), 'Thursday', '__DOW__'), 'Friday', '__DOW__'), 'Saturday', '__DOW__'), 'Sunday', '__DOW__'), '__DOW__') AS parts FROM incident_lines WHERE NOT starts_with(line, 'Dates')
), sides AS (
    SELECT 'left' AS side, parts[1] AS text FROM body
    UNION ALL SELECT 'right', parts[2] FROM body WHERE len(parts) > 1
)
SELECT 'raw' AS stage, side, 'fields' AS measure, CAST(len(string_split(text, ',')) AS INTEGER) AS value, count(*) AS lines FROM sides GROUP BY side, 4
UNION ALL
SELECT 'raw', side, 'quotes', CAST(length(text) - length(replace(text, '"', '')) AS INTEGER), count(*) FROM sides GROUP BY side, 4
UNION ALL
SELECT 'masked', side, 'fields', CAST(len(string_split(array_to_string(list_transform(string_split(text, '"'), lambda s, j: CASE WHEN j % 2 = 0 AND j <= len(string_split(text, '"')) - 1 THEN replace(s, ',', '__OR__') WHEN j % 2 = 0 THEN '"' || s ELSE s END), ''), ',')) AS INTEGER), count(*) FROM sides GROUP BY side, 4
