WITH kept AS (
    SELECT file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM pixel_train_lines
    WHERE NOT starts_with(line, 'label') AND len(string_split(regexp_replace(line, ',+$', ''), ',')) = 785
), labels AS (SELECT CAST(f[1] AS DOUBLE) AS label FROM kept)
SELECT label, count(*) AS n, count(*) / (SELECT count(*) FROM labels) AS share FROM labels GROUP BY label
