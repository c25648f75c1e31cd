WITH joined AS (
SELECT p.itemID_1, p.itemID_2, p.isDuplicate, p.generationMethod, i1.itemID AS i_itemID_1, i1.categoryID AS categoryID_1, i1.title AS title_1, i1.description AS description_1, i1.images_array AS images_array_1, i1.attrsJSON AS attrsJSON_1, i1.price AS price_1, i1.locationID AS locationID_1, i1.metroID AS metroID_1, i1.lat AS lat_1, i1.lon AS lon_1, i2.itemID AS i_itemID_2, i2.categoryID AS categoryID_2, i2.title AS title_2, i2.description AS description_2, i2.images_array AS images_array_2, i2.attrsJSON AS attrsJSON_2, i2.price AS price_2, i2.locationID AS locationID_2, i2.metroID AS metroID_2, i2.lat AS lat_2, i2.lon AS lon_2
FROM ad_pairs p JOIN ad_items i1 ON p.itemID_1 = i1.itemID JOIN ad_items i2 ON p.itemID_2 = i2.itemID
), master AS (
    SELECT j.*, l1.regionID AS regionID_1, l2.regionID AS regionID_2,
           c1.parentCategoryID AS parentCategoryID_1, c2.parentCategoryID AS parentCategoryID_2
    FROM joined j
    JOIN ad_locations l1 ON j.locationID_1 = l1.locationID JOIN ad_locations l2 ON j.locationID_2 = l2.locationID
    JOIN ad_categories c1 ON j.categoryID_1 = c1.categoryID JOIN ad_categories c2 ON j.categoryID_2 = c2.categoryID
), flags AS (SELECT isDuplicate, categoryID_1 = categoryID_2 AS categoryIDMatch, locationID_1 = locationID_2 AS locationIDMatch,
       regionID_1 = regionID_2 AS regionIDMatch, parentCategoryID_1 = parentCategoryID_2 AS parentCategoryIDMatch FROM master)
SELECT isDuplicate, count(*) AS pairs,
       sum(CASE WHEN categoryIDMatch THEN 1 ELSE 0 END) / count(*) AS categoryShare,
       sum(CASE WHEN locationIDMatch THEN 1 ELSE 0 END) / count(*) AS locationShare,
       sum(CASE WHEN regionIDMatch THEN 1 ELSE 0 END) / count(*) AS regionShare,
       sum(CASE WHEN parentCategoryIDMatch THEN 1 ELSE 0 END) / count(*) AS parentShare
FROM flags GROUP BY isDuplicate
