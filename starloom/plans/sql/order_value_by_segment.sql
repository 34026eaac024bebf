-- Average order value and lines per order per segment.
SELECT c.segment, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(round(sum(f.sales) / count(DISTINCT f.order_id), 2) AS DOUBLE) AS avg_order_value,
       CAST(round(CAST(count(*) AS DECIMAL(38,0)) / count(DISTINCT f.order_id), 2) AS DOUBLE) AS lines_per_order
FROM fact_order_lines f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.segment ORDER BY c.segment
