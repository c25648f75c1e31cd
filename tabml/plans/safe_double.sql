SELECT itemID, price AS priceRaw, coalesce(price, 1.0) AS price, lat AS latRaw, coalesce(lat, 0.0) AS lat,
       lon AS lonRaw, coalesce(lon, 0.0) AS lon FROM ad_items
