-- needs: incremental_ctes
-- Monthly sales summary of the star after the second extract.
SELECT CAST(f.order_date_key // 10000 AS SMALLINT) AS year, CAST(f.order_date_key // 100 % 100 AS SMALLINT) AS month_num,
       g.region, p.category, c.segment,
       count(*) AS lines, count(DISTINCT f.order_id) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales, CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact_order_lines2 f JOIN dim_geography2 g USING (geography_key) JOIN dim_product2 p USING (product_key)
JOIN dim_customer2 c USING (customer_key)
GROUP BY ALL
