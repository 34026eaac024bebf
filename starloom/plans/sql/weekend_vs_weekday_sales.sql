-- Weekend against weekday lines, orders and sales per order year.
SELECT d.year, d.is_weekend, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales
FROM fact_order_lines f JOIN dim_date d ON d.date_key = f.order_date_key
GROUP BY d.year, d.is_weekend ORDER BY d.year, d.is_weekend
