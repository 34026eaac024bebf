-- First and last order, recency, orders and sales per customer.
SELECT c.customer_id, min(d.full_date) AS first_order_date, max(d.full_date) AS last_order_date,
       CAST(date_diff('day', max(d.full_date), (SELECT max(full_date) + 1 FROM dim_date
            WHERE date_key IN (SELECT order_date_key FROM fact_order_lines))) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales
FROM fact_order_lines f JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_date d ON d.date_key = f.order_date_key
GROUP BY c.customer_id
