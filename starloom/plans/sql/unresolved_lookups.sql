-- needs: incremental_ctes
-- Update lines whose natural keys the first star lacks.
SELECT 'customer_key' AS key_column, CAST(count(DISTINCT row_id) AS BIGINT) AS missing
FROM upd_lines u WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = u.customer_id)
UNION ALL
SELECT 'product_key', CAST(count(DISTINCT row_id) AS BIGINT) FROM upd_lines u
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = u.product_id AND p.product_name = u.product_name)
UNION ALL
SELECT 'geography_key', CAST(count(DISTINCT row_id) AS BIGINT) FROM upd_lines u
WHERE NOT EXISTS (SELECT 1 FROM dim_geography g WHERE g.postal_code = u.postal_code AND g.city = u.city)
UNION ALL
SELECT 'ship_mode_key', CAST(count(DISTINCT row_id) AS BIGINT) FROM upd_lines u
WHERE NOT EXISTS (SELECT 1 FROM dim_ship_mode s WHERE s.ship_mode = u.ship_mode)
