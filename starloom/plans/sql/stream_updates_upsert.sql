-- needs: incremental_ctes
-- The fact after the second extract, shown by natural keys.
SELECT f.source_row_id, f.order_id,
       make_date(f.order_date_key // 10000, f.order_date_key // 100 % 100, f.order_date_key % 100) AS order_date,
       make_date(f.ship_date_key // 10000, f.ship_date_key // 100 % 100, f.ship_date_key % 100) AS ship_date,
       c.customer_id, c.segment, p.product_id, p.product_name, p.sub_category, s.ship_mode, f.quantity, f.sales
FROM fact_order_lines2 f JOIN dim_customer2 c ON c.customer_key = f.customer_key
JOIN dim_product2 p ON p.product_key = f.product_key JOIN dim_ship_mode2 s ON s.ship_mode_key = f.ship_mode_key
