-- Lines, sales, profit and margin per discount level.
SELECT CAST(discount * 100 AS DECIMAL(7,4)) AS discount_pct, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales, CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit,
       CAST(round(sum(profit) * 100 / nullif(sum(sales), 0), 2) AS DOUBLE) AS margin_pct
FROM fact_order_lines GROUP BY discount ORDER BY discount_pct
