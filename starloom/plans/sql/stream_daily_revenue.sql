-- Lines, orders and sales per order date of valid lines.
SELECT order_date, CAST(count(DISTINCT row_id) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales
FROM valid_lines GROUP BY order_date
