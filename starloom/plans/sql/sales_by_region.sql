-- Sales, profit and margin per region.
SELECT g.region,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit,
       CAST(round(sum(f.profit) * 100 / nullif(sum(f.sales), 0), 2) AS DOUBLE) AS profit_margin_pct
FROM fact_order_lines f JOIN dim_geography g ON g.geography_key = f.geography_key
GROUP BY g.region
ORDER BY total_sales DESC, g.region
