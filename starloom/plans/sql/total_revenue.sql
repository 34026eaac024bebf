-- Total revenue: exact sum of sales over the fact.
SELECT CAST(sum(sales) AS DECIMAL(38,4)) AS total_revenue FROM fact_order_lines
