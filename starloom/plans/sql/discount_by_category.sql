-- Mean line discount per category, as a percentage rounded to two places.
SELECT p.category,
       CAST(round(CAST(sum(f.discount) * 100 AS DECIMAL(38,4)) / count(*), 2) AS DOUBLE) AS avg_discount_pct
FROM fact_order_lines f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category
ORDER BY avg_discount_pct DESC, p.category
