SELECT categoryID, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, categoryID) AS INTEGER) AS rank
FROM ad_items GROUP BY categoryID
