-- How many orders have one line, two lines, and so on.
SELECT lines_per_order, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT order_id, CAST(count(*) AS BIGINT) AS lines_per_order FROM fact_order_lines GROUP BY order_id)
GROUP BY lines_per_order ORDER BY lines_per_order
