-- Row count per table of the full load.
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dim_ship_mode', count(*) FROM dim_ship_mode
UNION ALL SELECT 'fact_order_lines', count(*) FROM fact_order_lines
