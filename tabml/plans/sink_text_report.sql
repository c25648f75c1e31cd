SELECT row_number() OVER (ORDER BY categoryID) AS line_no,
       CAST(categoryID AS VARCHAR) || ' : ' || CAST(parentCategoryID AS VARCHAR) AS line
FROM ad_categories
