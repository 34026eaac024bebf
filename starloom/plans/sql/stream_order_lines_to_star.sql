-- Valid lines as the star shows them by natural keys.
SELECT row_id AS source_row_id, order_id, order_date, ship_date, customer_id, product_id, product_name,
       postal_code, city, ship_mode, sales, quantity, discount, profit,
       CAST(date_diff('day', order_date, ship_date) AS SMALLINT) AS days_to_ship
FROM valid_lines
