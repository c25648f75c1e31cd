SELECT * FROM ad_pairs_test
