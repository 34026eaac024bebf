-- Lines that share an order, customer, product, place or date with the line of the lowest row id.
SELECT l.column_name, l.value, f.source_row_id, f.order_id,
       CAST(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_date,
       c.customer_id, p.product_name, g.city, f.sales
FROM (SELECT unnest(['order_date_key', 'ship_date_key', 'customer_key', 'product_key', 'geography_key', 'order_id']) AS column_name,
             unnest([CAST(order_date_key AS VARCHAR), CAST(ship_date_key AS VARCHAR), CAST(customer_key AS VARCHAR),
                     CAST(product_key AS VARCHAR), CAST(geography_key AS VARCHAR), order_id]) AS value
      FROM fact_order_lines WHERE source_row_id = (SELECT min(source_row_id) FROM fact_order_lines)) l
JOIN fact_order_lines f ON l.value = CASE l.column_name
       WHEN 'order_date_key' THEN CAST(f.order_date_key AS VARCHAR) WHEN 'ship_date_key' THEN CAST(f.ship_date_key AS VARCHAR)
       WHEN 'customer_key' THEN CAST(f.customer_key AS VARCHAR) WHEN 'product_key' THEN CAST(f.product_key AS VARCHAR)
       WHEN 'geography_key' THEN CAST(f.geography_key AS VARCHAR) ELSE f.order_id END
JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key) JOIN dim_geography g USING (geography_key)
