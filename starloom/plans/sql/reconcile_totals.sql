-- Breakdown totals against the grand total.
SELECT b.breakdown, b.breakdown_total, t.grand_total,
       CAST(b.breakdown_total - t.grand_total AS DECIMAL(38,4)) AS difference
FROM (
  SELECT 'region' AS breakdown, CAST(sum(s) AS DECIMAL(38,4)) AS breakdown_total FROM
    (SELECT g.region, sum(f.sales) AS s FROM fact_order_lines f JOIN dim_geography g ON g.geography_key = f.geography_key GROUP BY g.region)
  UNION ALL
  SELECT 'year', CAST(sum(s) AS DECIMAL(38,4)) FROM
    (SELECT d.year, sum(f.sales) AS s FROM fact_order_lines f JOIN dim_date d ON d.date_key = f.order_date_key GROUP BY d.year)
  UNION ALL
  SELECT 'category', CAST(sum(s) AS DECIMAL(38,4)) FROM
    (SELECT p.category, sum(f.sales) AS s FROM fact_order_lines f JOIN dim_product p ON p.product_key = f.product_key GROUP BY p.category)
  UNION ALL
  SELECT 'segment', CAST(sum(s) AS DECIMAL(38,4)) FROM
    (SELECT c.segment, sum(f.sales) AS s FROM fact_order_lines f JOIN dim_customer c ON c.customer_key = f.customer_key GROUP BY c.segment)
) b CROSS JOIN (SELECT CAST(sum(sales) AS DECIMAL(38,4)) AS grand_total FROM fact_order_lines) t
