-- One row per order.
SELECT f.order_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales, CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit,
       min(o.full_date) AS first_order_date, max(s.full_date) AS last_ship_date,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_order_lines f JOIN dim_date o ON o.date_key = f.order_date_key
JOIN dim_date s ON s.date_key = f.ship_date_key
GROUP BY f.order_id
