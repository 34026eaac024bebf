-- Monthly sales, profit and orders per category.
SELECT d.year, d.month_num, p.category,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales, CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact_order_lines f JOIN dim_date d ON d.date_key = f.order_date_key
JOIN dim_product p ON p.product_key = f.product_key
GROUP BY d.year, d.month_num, p.category ORDER BY d.year, d.month_num, p.category
