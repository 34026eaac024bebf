-- Sales and distinct orders per order year.
SELECT d.year, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact_order_lines f JOIN dim_date d ON d.date_key = f.order_date_key
GROUP BY d.year ORDER BY d.year
