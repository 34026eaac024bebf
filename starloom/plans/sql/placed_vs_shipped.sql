-- Orders placed in 2016 against orders shipped in 2016.
SELECT 'Placed in 2016' AS basis, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM fact_order_lines WHERE order_date_key BETWEEN 20160101 AND 20161231
UNION ALL
SELECT 'Shipped in 2016', CAST(count(DISTINCT order_id) AS BIGINT), CAST(sum(quantity) AS BIGINT),
       CAST(sum(sales) AS DECIMAL(38,4)), CAST(sum(profit) AS DECIMAL(38,4))
FROM fact_order_lines WHERE ship_date_key BETWEEN 20160101 AND 20161231
