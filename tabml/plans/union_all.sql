SELECT itemID_1, itemID_2, 'train' AS source FROM ad_pairs
UNION ALL SELECT itemID_1, itemID_2, 'test' AS source FROM ad_pairs_test
