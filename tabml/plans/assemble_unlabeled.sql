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
), valid AS (
    SELECT s.file, s.first_line, s.fields FROM split s JOIN judged j ON s.file = j.file AND s.first_line = j.first_line
    WHERE j.reason IS NULL
), items AS (
    SELECT CAST(replace(CASE WHEN fields[1] = '' THEN NULL WHEN regexp_full_match(fields[1], '".*"') THEN substr(fields[1], 2, length(fields[1]) - 2) ELSE fields[1] END, chr(1), ',') AS BIGINT) AS itemID,
           CAST(replace(CASE WHEN fields[2] = '' THEN NULL WHEN regexp_full_match(fields[2], '".*"') THEN substr(fields[2], 2, length(fields[2]) - 2) ELSE fields[2] END, chr(1), ',') AS BIGINT) AS categoryID,
           CAST(replace(CASE WHEN fields[3] = '' THEN NULL WHEN regexp_full_match(fields[3], '".*"') THEN substr(fields[3], 2, length(fields[3]) - 2) ELSE fields[3] END, chr(1), ',') AS VARCHAR) AS title,
           CAST(replace(CASE WHEN fields[4] = '' THEN NULL WHEN regexp_full_match(fields[4], '".*"') THEN substr(fields[4], 2, length(fields[4]) - 2) ELSE fields[4] END, chr(1), ',') AS VARCHAR) AS description,
           CAST(replace(CASE WHEN fields[5] = '' THEN NULL WHEN regexp_full_match(fields[5], '".*"') THEN substr(fields[5], 2, length(fields[5]) - 2) ELSE fields[5] END, chr(1), ',') AS VARCHAR) AS images_array,
           CAST(replace(CASE WHEN fields[6] = '' THEN NULL WHEN regexp_full_match(fields[6], '".*"') THEN substr(fields[6], 2, length(fields[6]) - 2) ELSE fields[6] END, chr(1), ',') AS VARCHAR) AS attrsJSON,
           CAST(replace(CASE WHEN fields[7] = '' THEN NULL WHEN regexp_full_match(fields[7], '".*"') THEN substr(fields[7], 2, length(fields[7]) - 2) ELSE fields[7] END, chr(1), ',') AS DOUBLE) AS price,
           CAST(replace(CASE WHEN fields[8] = '' THEN NULL WHEN regexp_full_match(fields[8], '".*"') THEN substr(fields[8], 2, length(fields[8]) - 2) ELSE fields[8] END, chr(1), ',') AS BIGINT) AS locationID,
           CAST(replace(CASE WHEN fields[9] = '' THEN NULL WHEN regexp_full_match(fields[9], '".*"') THEN substr(fields[9], 2, length(fields[9]) - 2) ELSE fields[9] END, chr(1), ',') AS DOUBLE) AS metroID,
           CAST(replace(CASE WHEN fields[10] = '' THEN NULL WHEN regexp_full_match(fields[10], '".*"') THEN substr(fields[10], 2, length(fields[10]) - 2) ELSE fields[10] END, chr(1), ',') AS DOUBLE) AS lat,
           CAST(replace(CASE WHEN fields[11] = '' THEN NULL WHEN regexp_full_match(fields[11], '".*"') THEN substr(fields[11], 2, length(fields[11]) - 2) ELSE fields[11] END, chr(1), ',') AS DOUBLE) AS lon
    FROM valid
), sjoined AS (
    SELECT p.id, p.itemID_1, p.itemID_2, i1.itemID AS i_itemID_1, i1.categoryID AS categoryID_1, i1.title AS title_1, i1.description AS description_1, i1.images_array AS images_array_1, i1.attrsJSON AS attrsJSON_1, i1.price AS price_1, i1.locationID AS locationID_1, i1.metroID AS metroID_1, i1.lat AS lat_1, i1.lon AS lon_1, i2.itemID AS i_itemID_2, i2.categoryID AS categoryID_2, i2.title AS title_2, i2.description AS description_2, i2.images_array AS images_array_2, i2.attrsJSON AS attrsJSON_2, i2.price AS price_2, i2.locationID AS locationID_2, i2.metroID AS metroID_2, i2.lat AS lat_2, i2.lon AS lon_2
    FROM ad_pairs_test p JOIN items i1 ON p.itemID_1 = i1.itemID JOIN items i2 ON p.itemID_2 = i2.itemID
), scoring AS (
    SELECT j.*, l1.regionID AS regionID_1, l2.regionID AS regionID_2,
           c1.parentCategoryID AS parentCategoryID_1, c2.parentCategoryID AS parentCategoryID_2
    FROM sjoined j
    JOIN ad_locations l1 ON j.locationID_1 = l1.locationID JOIN ad_locations l2 ON j.locationID_2 = l2.locationID
    JOIN ad_categories c1 ON j.categoryID_1 = c1.categoryID JOIN ad_categories c2 ON j.categoryID_2 = c2.categoryID
)
SELECT id, [CAST(categoryID_1 AS DOUBLE), CAST(locationID_1 AS DOUBLE), CAST(regionID_1 AS DOUBLE),
       CAST(parentCategoryID_1 AS DOUBLE)] AS features FROM scoring
