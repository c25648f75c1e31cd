WITH RECURSIVE links AS (
  SELECT itemID_1 AS a, itemID_2 AS b FROM ad_pairs WHERE isDuplicate = 1
  UNION SELECT itemID_2, itemID_1 FROM ad_pairs WHERE isDuplicate = 1),
reached(itemID, other) AS (
  SELECT a, a FROM links
  UNION SELECT r.itemID, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT itemID, min(other) AS groupID, count(*) AS ads FROM reached GROUP BY itemID
