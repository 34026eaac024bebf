-- Number of distinct orders.
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM fact_order_lines
