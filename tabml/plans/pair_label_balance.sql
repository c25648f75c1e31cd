SELECT generationMethod, isDuplicate, count(*) AS pairs, count(DISTINCT (itemID_1, itemID_2)) AS distinct_pairs
FROM ad_pairs GROUP BY generationMethod, isDuplicate
