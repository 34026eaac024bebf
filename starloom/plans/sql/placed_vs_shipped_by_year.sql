-- Per calendar year: orders and sales placed in it and shipped in it.
SELECT y.year,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS placed_orders, p.sales AS placed_sales,
       CAST(coalesce(s.orders, 0) AS BIGINT) AS shipped_orders, s.sales AS shipped_sales
FROM (SELECT CAST(order_date_key // 10000 AS SMALLINT) AS year FROM fact_order_lines
      UNION SELECT CAST(ship_date_key // 10000 AS SMALLINT) FROM fact_order_lines) y
LEFT JOIN (SELECT CAST(order_date_key // 10000 AS SMALLINT) AS year, count(DISTINCT order_id) AS orders,
                  CAST(sum(sales) AS DECIMAL(38,4)) AS sales FROM fact_order_lines GROUP BY 1) p ON p.year = y.year
LEFT JOIN (SELECT CAST(ship_date_key // 10000 AS SMALLINT) AS year, count(DISTINCT order_id) AS orders,
                  CAST(sum(sales) AS DECIMAL(38,4)) AS sales FROM fact_order_lines GROUP BY 1) s ON s.year = y.year
ORDER BY y.year
