SELECT * FROM ad_items
