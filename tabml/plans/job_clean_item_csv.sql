WITH base AS (
    SELECT file, line_no, line,
           length(line) - length(replace(line, '"', '')) AS q,
           length(replace(line, '""', '')) - length(replace(replace(line, '""', ''), '"', '')) AS qn
    FROM ad_item_lines
), before AS (
    SELECT *, coalesce(sum(q) OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bq
    FROM base
), tagged AS (
    SELECT *, max(CASE WHEN bq % 2 = 0 THEN line_no END) OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS first_line,
           max(CASE WHEN bq % 2 = 0 OR qn > 0 THEN line_no END) OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS field_id,
           (bq + q) % 2 = 1 AS open_end
    FROM before
), totals AS (
    SELECT file, sum(q) AS tq, max(CASE WHEN bq % 2 = 0 THEN line_no END) AS last_start FROM before GROUP BY file
), unfinished AS (
    SELECT file, last_start AS first_line FROM totals WHERE tq % 2 = 1
), records AS (
    SELECT t.file, t.first_line, replace(string_agg(t.line, '' ORDER BY t.line_no), '""', '') AS record
    FROM tagged t
    WHERE NOT EXISTS (SELECT 1 FROM unfinished u WHERE u.file = t.file AND u.first_line = t.first_line)
    GROUP BY t.file, t.first_line
), kept AS (
    SELECT * FROM records WHERE first_line <> 1 AND record <> ''
), too_long AS (
    SELECT file, first_line FROM (
        SELECT file, first_line, field_id, count(*) AS c FROM tagged
        WHERE open_end AND length(line) > 0 GROUP BY file, first_line, field_id)
    GROUP BY file, first_line HAVING max(c) >= 1000
), ncols AS (
    SELECT file, len(string_split(line, ',')) AS ncols FROM ad_item_lines WHERE line_no = 1
), split AS (
    SELECT k.file, k.first_line, k.record, n.ncols,
           string_split(array_to_string(list_transform(string_split(k.record, '"'), lambda s, j:
               CASE WHEN j % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '"'), ',') AS fields
    FROM kept k JOIN ncols n ON k.file = n.file
), judged AS (
    SELECT s.file, s.first_line, s.record,
           CASE WHEN tl.file IS NOT NULL THEN 'open_too_long'
                WHEN list_bool_or(list_transform(s.fields, lambda x: strpos(x, '"') > 0 AND NOT regexp_full_match(x, '"[^"]*"'))) THEN 'quote_in_field'
                WHEN len(s.fields) > s.ncols THEN 'too_many_fields'
                WHEN len(s.fields) < s.ncols THEN 'too_few_fields' END AS reason
    FROM split s LEFT JOIN too_long tl ON s.file = tl.file AND s.first_line = tl.first_line
)
SELECT file, first_line, record FROM judged WHERE reason IS NULL
