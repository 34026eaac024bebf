-- Ten customers with the highest sales.
SELECT c.customer_id, c.customer_name, c.segment, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact_order_lines f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_id, c.customer_name, c.segment
ORDER BY total_sales DESC, c.customer_id LIMIT 10
