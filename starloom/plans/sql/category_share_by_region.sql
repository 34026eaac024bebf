-- Each category's share of its region's sales.
SELECT region, category, total_sales,
       CAST(round(total_sales * 100 / nullif(sum(total_sales) OVER (PARTITION BY region), 0), 2) AS DOUBLE) AS share_pct
FROM (SELECT g.region, p.category, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales
      FROM fact_order_lines f JOIN dim_geography g ON g.geography_key = f.geography_key
      JOIN dim_product p ON p.product_key = f.product_key GROUP BY g.region, p.category)
ORDER BY region, share_pct DESC, category
