-- Sales and profit per region, year and quarter with rollup subtotals.
SELECT g.region, d.year, d.quarter, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact_order_lines f JOIN dim_geography g ON g.geography_key = f.geography_key
JOIN dim_date d ON d.date_key = f.order_date_key
GROUP BY ROLLUP (g.region, d.year, d.quarter)
ORDER BY g.region NULLS LAST, d.year NULLS LAST, d.quarter NULLS LAST
