-- Sales, profit, orders and customers per stored customer segment.
SELECT c.segment, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_order_lines f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.segment ORDER BY total_sales DESC, c.segment
