-- Year-over-year sales growth per region.
SELECT cur.region, cur.year, cur.total_sales, prev.total_sales AS prior_sales,
       CAST(round((cur.total_sales - prev.total_sales) * 100 / nullif(prev.total_sales, 0), 2) AS DOUBLE) AS growth_pct
FROM (SELECT g.region, d.year, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales
      FROM fact_order_lines f JOIN dim_geography g ON g.geography_key = f.geography_key
      JOIN dim_date d ON d.date_key = f.order_date_key GROUP BY g.region, d.year) cur
LEFT JOIN (SELECT g.region, d.year, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales
      FROM fact_order_lines f JOIN dim_geography g ON g.geography_key = f.geography_key
      JOIN dim_date d ON d.date_key = f.order_date_key GROUP BY g.region, d.year) prev
  ON prev.region = cur.region AND prev.year = cur.year - 1
ORDER BY cur.region, cur.year
