WITH joined AS (
SELECT p.itemID_1, p.itemID_2, p.isDuplicate, p.generationMethod, i1.itemID AS i_itemID_1, i1.categoryID AS categoryID_1, i1.title AS title_1, i1.description AS description_1, i1.images_array AS images_array_1, i1.attrsJSON AS attrsJSON_1, i1.price AS price_1, i1.locationID AS locationID_1, i1.metroID AS metroID_1, i1.lat AS lat_1, i1.lon AS lon_1, i2.itemID AS i_itemID_2, i2.categoryID AS categoryID_2, i2.title AS title_2, i2.description AS description_2, i2.images_array AS images_array_2, i2.attrsJSON AS attrsJSON_2, i2.price AS price_2, i2.locationID AS locationID_2, i2.metroID AS metroID_2, i2.lat AS lat_2, i2.lon AS lon_2
FROM ad_pairs p JOIN ad_items i1 ON p.itemID_1 = i1.itemID JOIN ad_items i2 ON p.itemID_2 = i2.itemID
), master AS (
    SELECT j.*, l1.regionID AS regionID_1, l2.regionID AS regionID_2,
           c1.parentCategoryID AS parentCategoryID_1, c2.parentCategoryID AS parentCategoryID_2
    FROM joined j
    JOIN ad_locations l1 ON j.locationID_1 = l1.locationID JOIN ad_locations l2 ON j.locationID_2 = l2.locationID
    JOIN ad_categories c1 ON j.categoryID_1 = c1.categoryID JOIN ad_categories c2 ON j.categoryID_2 = c2.categoryID
), s AS (
    SELECT -abs(coalesce(CASE WHEN coalesce(price_1, 1.0) > 0 THEN log10(coalesce(price_1, 1.0)) END, 0.0) - coalesce(CASE WHEN coalesce(price_2, 1.0) > 0 THEN log10(coalesce(price_2, 1.0)) END, 0.0)) AS score, isDuplicate AS label FROM master
), g AS (
    SELECT score, sum(label) AS p, count(*) - sum(label) AS n FROM s GROUP BY score
), cum AS (
    SELECT score, p, sum(p) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS fp FROM g
), pts AS (
    SELECT score, p, tp / (tp + fp) AS prec FROM cum
), lagged AS (
    SELECT p, prec, coalesce(lag(prec) OVER (ORDER BY score DESC), prec) AS prev FROM pts
)
SELECT CAST(sum(p / (SELECT sum(p) FROM g) * (prec + prev) / 2) AS DOUBLE) AS areaUnderPR FROM lagged
