SELECT p.itemID_1, p.itemID_2, p.isDuplicate, p.generationMethod, i1.itemID AS i_itemID_1, i1.categoryID AS categoryID_1, i1.title AS title_1, i1.description AS description_1, i1.images_array AS images_array_1, i1.attrsJSON AS attrsJSON_1, i1.price AS price_1, i1.locationID AS locationID_1, i1.metroID AS metroID_1, i1.lat AS lat_1, i1.lon AS lon_1, i2.itemID AS i_itemID_2, i2.categoryID AS categoryID_2, i2.title AS title_2, i2.description AS description_2, i2.images_array AS images_array_2, i2.attrsJSON AS attrsJSON_2, i2.price AS price_2, i2.locationID AS locationID_2, i2.metroID AS metroID_2, i2.lat AS lat_2, i2.lon AS lon_2
FROM ad_pairs p JOIN ad_items i1 ON p.itemID_1 = i1.itemID JOIN ad_items i2 ON p.itemID_2 = i2.itemID
