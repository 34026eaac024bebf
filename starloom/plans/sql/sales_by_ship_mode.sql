-- Sales, profit, orders and units per ship mode and order year.
SELECT s.ship_mode, d.year, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact_order_lines f JOIN dim_ship_mode s ON s.ship_mode_key = f.ship_mode_key
JOIN dim_date d ON d.date_key = f.order_date_key
GROUP BY s.ship_mode, d.year ORDER BY s.ship_mode, d.year
