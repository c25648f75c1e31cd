WITH joined AS (
SELECT p.itemID_1, p.itemID_2, p.isDuplicate, p.generationMethod, i1.itemID AS i_itemID_1, i1.categoryID AS categoryID_1, i1.title AS title_1, i1.description AS description_1, i1.images_array AS images_array_1, i1.attrsJSON AS attrsJSON_1, i1.price AS price_1, i1.locationID AS locationID_1, i1.metroID AS metroID_1, i1.lat AS lat_1, i1.lon AS lon_1, i2.itemID AS i_itemID_2, i2.categoryID AS categoryID_2, i2.title AS title_2, i2.description AS description_2, i2.images_array AS images_array_2, i2.attrsJSON AS attrsJSON_2, i2.price AS price_2, i2.locationID AS locationID_2, i2.metroID AS metroID_2, i2.lat AS lat_2, i2.lon AS lon_2
FROM ad_pairs p JOIN ad_items i1 ON p.itemID_1 = i1.itemID JOIN ad_items i2 ON p.itemID_2 = i2.itemID
), master AS (
    SELECT j.*, l1.regionID AS regionID_1, l2.regionID AS regionID_2,
           c1.parentCategoryID AS parentCategoryID_1, c2.parentCategoryID AS parentCategoryID_2
    FROM joined j
    JOIN ad_locations l1 ON j.locationID_1 = l1.locationID JOIN ad_locations l2 ON j.locationID_2 = l2.locationID
    JOIN ad_categories c1 ON j.categoryID_1 = c1.categoryID JOIN ad_categories c2 ON j.categoryID_2 = c2.categoryID
), code_categoryID_1 AS (
    SELECT CAST(categoryID_1 AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(categoryID_1 AS VARCHAR)) - 1 AS DOUBLE) AS code
    FROM master GROUP BY 1
), code_locationID_1 AS (
    SELECT CAST(locationID_1 AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(locationID_1 AS VARCHAR)) - 1 AS DOUBLE) AS code
    FROM master GROUP BY 1
), code_regionID_1 AS (
    SELECT CAST(regionID_1 AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(regionID_1 AS VARCHAR)) - 1 AS DOUBLE) AS code
    FROM master GROUP BY 1
), code_parentCategoryID_1 AS (
    SELECT CAST(parentCategoryID_1 AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(parentCategoryID_1 AS VARCHAR)) - 1 AS DOUBLE) AS code
    FROM master GROUP BY 1
), code_categoryID_2 AS (
    SELECT CAST(categoryID_2 AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(categoryID_2 AS VARCHAR)) - 1 AS DOUBLE) AS code
    FROM master GROUP BY 1
), code_locationID_2 AS (
    SELECT CAST(locationID_2 AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(locationID_2 AS VARCHAR)) - 1 AS DOUBLE) AS code
    FROM master GROUP BY 1
), code_regionID_2 AS (
    SELECT CAST(regionID_2 AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(regionID_2 AS VARCHAR)) - 1 AS DOUBLE) AS code
    FROM master GROUP BY 1
), code_parentCategoryID_2 AS (
    SELECT CAST(parentCategoryID_2 AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(parentCategoryID_2 AS VARCHAR)) - 1 AS DOUBLE) AS code
    FROM master GROUP BY 1
)
SELECT m.itemID_1, m.itemID_2, CAST(m.isDuplicate AS DOUBLE) AS label,
       [code_categoryID_1.code, code_locationID_1.code, code_regionID_1.code, code_parentCategoryID_1.code, code_categoryID_2.code, code_locationID_2.code, code_regionID_2.code, code_parentCategoryID_2.code] AS features
FROM master m JOIN code_categoryID_1 ON CAST(m.categoryID_1 AS VARCHAR) = code_categoryID_1.v JOIN code_locationID_1 ON CAST(m.locationID_1 AS VARCHAR) = code_locationID_1.v JOIN code_regionID_1 ON CAST(m.regionID_1 AS VARCHAR) = code_regionID_1.v JOIN code_parentCategoryID_1 ON CAST(m.parentCategoryID_1 AS VARCHAR) = code_parentCategoryID_1.v JOIN code_categoryID_2 ON CAST(m.categoryID_2 AS VARCHAR) = code_categoryID_2.v JOIN code_locationID_2 ON CAST(m.locationID_2 AS VARCHAR) = code_locationID_2.v JOIN code_regionID_2 ON CAST(m.regionID_2 AS VARCHAR) = code_regionID_2.v JOIN code_parentCategoryID_2 ON CAST(m.parentCategoryID_2 AS VARCHAR) = code_parentCategoryID_2.v
