WITH kept AS (
    SELECT file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM pixel_train_lines
    WHERE NOT starts_with(line, 'label') AND len(string_split(regexp_replace(line, ',+$', ''), ',')) = 785
)
SELECT file, line_no, CAST(f[1] AS DOUBLE) AS label, list_transform(f[2:785], lambda x: CAST(x AS DOUBLE)) AS features FROM kept
