WITH counted AS (
  SELECT least(itemID_1, itemID_2) AS a, greatest(itemID_1, itemID_2) AS b,
         count(*) FILTER (WHERE isDuplicate = 0) AS negatives, count(*) FILTER (WHERE isDuplicate = 1) AS positives
  FROM ad_pairs WHERE itemID_1 <> itemID_2 GROUP BY 1, 2
), duplicates AS (
  SELECT a AS ad, b AS twin FROM counted WHERE positives > 0
  UNION ALL SELECT b, a FROM counted WHERE positives > 0
), common AS (
  SELECT c.a, c.b, count(*) AS n
  FROM counted c JOIN duplicates x ON x.ad = c.a JOIN duplicates y ON y.ad = c.b AND y.twin = x.twin
  WHERE c.negatives > 0 GROUP BY 1, 2
)
SELECT c.a AS itemID_1, c.b AS itemID_2, negatives AS negativeRows, positives AS positiveRows, coalesce(n, 0) AS commonDuplicates
FROM counted c LEFT JOIN common USING (a, b)
WHERE negatives > 0 AND (positives > 0 OR n IS NOT NULL)
