WITH items AS (
  SELECT i.itemID, list_distinct(regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{N}]+')) AS title,
         list_distinct(regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}]+')) AS description,
         list_distinct(list_filter(list_transform(string_split(coalesce(images_array, ''), ','), lambda x: trim(x)), lambda x: x <> '')) AS images,
         CASE WHEN json_valid(attrsJSON) AND json_type(attrsJSON) = 'OBJECT' THEN attrsJSON ELSE '{}' END AS attributes
  FROM ad_items i JOIN ad_locations USING (locationID) JOIN ad_categories USING (categoryID)),
pairs AS (
  SELECT p.itemID_1, p.itemID_2, p.isDuplicate, a.title AS t1, b.title AS t2, a.description AS d1, b.description AS d2,
         a.images AS i1, b.images AS i2, a.attributes AS j1, b.attributes AS j2,
         list_intersect(json_keys(a.attributes), json_keys(b.attributes)) AS keys
  FROM ad_pairs p JOIN items a ON a.itemID = p.itemID_1 JOIN items b ON b.itemID = p.itemID_2)
SELECT itemID_1, itemID_2, isDuplicate,
       len(list_intersect(t1, t2)) / nullif(len(list_distinct(list_concat(t1, t2))), 0) AS titleSimilarity,
       len(list_intersect(d1, d2)) / nullif(len(list_distinct(list_concat(d1, d2))), 0) AS descriptionSimilarity,
       len(list_intersect(i1, i2)) AS sharedImages, len(keys) AS commonAttributes,
       len(list_filter(keys, lambda k: json_extract_string(j1, '$."' || k || '"') IS NOT DISTINCT FROM json_extract_string(j2, '$."' || k || '"'))) AS equalAttributes
FROM pairs
