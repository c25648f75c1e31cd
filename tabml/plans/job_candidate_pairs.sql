WITH titles AS (
  SELECT itemID, any_value(categoryID) AS categoryID, any_value(locationID) AS locationID,
         list_distinct(regexp_extract_all(lower(any_value(title)), '[\p{L}\p{N}]+')) AS words
  FROM ad_items WHERE title IS NOT NULL GROUP BY itemID),
met AS (
  SELECT a.itemID AS itemID_1, b.itemID AS itemID_2, len(list_intersect(a.words, b.words)) AS common, len(a.words) + len(b.words) AS total
  FROM titles a JOIN titles b ON a.categoryID = b.categoryID AND a.locationID = b.locationID AND a.itemID < b.itemID
  WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT itemID_1, itemID_2, common / (total - common) AS titleSimilarity FROM met WHERE 2 * common >= total - common
