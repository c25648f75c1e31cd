SELECT * FROM ad_pairs
