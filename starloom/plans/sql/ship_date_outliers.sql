-- Lines shipped before ordered or more than 30 days after.
SELECT source_row_id, order_id, order_date_key, ship_date_key, days_to_ship,
       CASE WHEN days_to_ship < 0 THEN 'before_order' ELSE 'late' END AS kind
FROM fact_order_lines WHERE days_to_ship < 0 OR days_to_ship > 30
ORDER BY source_row_id
