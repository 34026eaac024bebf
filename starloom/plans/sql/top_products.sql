-- Five best-selling (name, category, sub-category) groups.
SELECT p.product_name, p.category, p.sub_category,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_units,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact_order_lines f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.product_name, p.category, p.sub_category
ORDER BY total_sales DESC, p.product_name, p.category, p.sub_category
LIMIT 5
