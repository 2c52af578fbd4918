WITH {{catalog_cte}}
SELECT * FROM catalog
