-- Ids with several names, names with several ids, postal codes with several cities.
SELECT 'product_id' AS kind, product_id AS value, CAST(count(DISTINCT product_name) AS BIGINT) AS variants
FROM valid_lines GROUP BY product_id HAVING count(DISTINCT product_name) > 1
UNION ALL
SELECT 'product_name', product_name, CAST(count(DISTINCT product_id) AS BIGINT)
FROM valid_lines GROUP BY product_name HAVING count(DISTINCT product_id) > 1
UNION ALL
SELECT 'postal_code', postal_code, CAST(count(DISTINCT city) AS BIGINT)
FROM valid_lines GROUP BY postal_code HAVING count(DISTINCT city) > 1
