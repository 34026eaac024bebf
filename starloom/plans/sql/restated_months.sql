-- needs: incremental_ctes
-- Months whose totals changed with the second extract.
SELECT CAST(coalesce(b.y, a.y) AS SMALLINT) AS year, CAST(coalesce(b.m, a.m) AS SMALLINT) AS month_num,
       b.s AS sales_before, a.s AS sales_after, b.p AS profit_before, a.p AS profit_after,
       CAST(coalesce(b.o, 0) AS BIGINT) AS orders_before, CAST(coalesce(a.o, 0) AS BIGINT) AS orders_after,
       CAST(coalesce(a.s, 0) - coalesce(b.s, 0) AS DECIMAL(38,4)) AS sales_change
FROM (SELECT order_date_key // 10000 AS y, order_date_key // 100 % 100 AS m, CAST(sum(sales) AS DECIMAL(38,4)) AS s,
             CAST(sum(profit) AS DECIMAL(38,4)) AS p, count(DISTINCT order_id) AS o FROM fact_order_lines GROUP BY 1, 2) b
FULL JOIN (SELECT order_date_key // 10000 AS y, order_date_key // 100 % 100 AS m, CAST(sum(sales) AS DECIMAL(38,4)) AS s,
             CAST(sum(profit) AS DECIMAL(38,4)) AS p, count(DISTINCT order_id) AS o FROM fact_order_lines2 GROUP BY 1, 2) a
  ON a.y = b.y AND a.m = b.m
WHERE b.s IS DISTINCT FROM a.s OR b.p IS DISTINCT FROM a.p OR coalesce(b.o, 0) <> coalesce(a.o, 0)
ORDER BY year, month_num
