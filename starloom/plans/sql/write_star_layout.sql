-- The fact with its order year.
SELECT CAST(order_date_key // 10000 AS SMALLINT) AS order_year, * FROM fact_order_lines
