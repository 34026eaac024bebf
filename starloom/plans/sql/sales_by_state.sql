-- Sales, profit, orders and customers per region and state.
SELECT g.region, g.state, CAST(sum(f.sales) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_order_lines f JOIN dim_geography g ON g.geography_key = f.geography_key
GROUP BY g.region, g.state ORDER BY total_sales DESC, g.region, g.state
