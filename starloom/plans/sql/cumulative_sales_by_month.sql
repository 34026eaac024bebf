-- Monthly sales with a running total that restarts each year.
SELECT year, month_num, month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY year ORDER BY month_num) AS DECIMAL(38,4)) AS year_to_date_sales
FROM (SELECT d.year, d.month_num, CAST(sum(f.sales) AS DECIMAL(38,4)) AS month_sales
      FROM fact_order_lines f JOIN dim_date d ON d.date_key = f.order_date_key GROUP BY d.year, d.month_num)
ORDER BY year, month_num
