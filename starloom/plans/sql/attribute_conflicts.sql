-- Natural keys whose lines disagree on attributes, with the kept combination.
SELECT 'customer' AS dimension, customer_id AS natural_key,
       CAST(count(DISTINCT (customer_name, segment)) AS BIGINT) AS variants,
       arg_min(customer_name || ' | ' || segment, row_id) AS kept
FROM valid_lines GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1
UNION ALL
SELECT 'product', product_id || ' | ' || product_name, CAST(count(DISTINCT (category, sub_category)) AS BIGINT),
       arg_min(category || ' | ' || sub_category, row_id)
FROM valid_lines GROUP BY product_id, product_name HAVING count(DISTINCT (category, sub_category)) > 1
UNION ALL
SELECT 'geography', postal_code || ' | ' || city, CAST(count(DISTINCT (state, region, country)) AS BIGINT),
       arg_min(state || ' | ' || region || ' | ' || country, row_id)
FROM valid_lines GROUP BY postal_code, city HAVING count(DISTINCT (state, region, country)) > 1
