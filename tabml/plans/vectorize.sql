SELECT itemID, [coalesce(price, 1.0), coalesce(lat, 0.0), coalesce(lon, 0.0)] AS features FROM ad_items
