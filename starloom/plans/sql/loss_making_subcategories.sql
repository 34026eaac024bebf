-- Sub-categories with negative total profit, worst first.
SELECT p.category, p.sub_category,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact_order_lines f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category, p.sub_category
HAVING sum(f.profit) < 0
ORDER BY total_profit, p.category, p.sub_category
