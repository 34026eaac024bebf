-- The later extract's valid lines and the star after loading them onto the first.
upd_raw_rows AS (SELECT DISTINCT * FROM order_line_updates),
upd_line_copies AS (SELECT row_id, count(*) AS copies FROM upd_raw_rows GROUP BY row_id),
upd_checked_lines AS (
  SELECT r.*
  FROM upd_raw_rows r JOIN upd_line_copies c ON c.row_id = r.row_id
  WHERE c.copies = 1
    AND coalesce(r.order_id, '') <> '' AND coalesce(r.order_date, '') <> ''
    AND coalesce(r.ship_date, '') <> '' AND coalesce(r.ship_mode, '') <> ''
    AND coalesce(r.customer_id, '') <> '' AND coalesce(r.customer_name, '') <> ''
    AND coalesce(r.segment, '') <> '' AND coalesce(r.country, '') <> ''
    AND coalesce(r.city, '') <> '' AND coalesce(r.state, '') <> ''
    AND coalesce(r.postal_code, '') <> '' AND coalesce(r.region, '') <> ''
    AND coalesce(r.product_id, '') <> '' AND coalesce(r.category, '') <> ''
    AND coalesce(r.sub_category, '') <> '' AND coalesce(r.product_name, '') <> ''
    AND coalesce(r.sales, '') <> '' AND coalesce(r.quantity, '') <> ''
    AND coalesce(r.discount, '') <> '' AND coalesce(r.profit, '') <> ''
    AND regexp_full_match(r.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(r.order_date, '%m/%d/%Y') IS NOT NULL
    AND regexp_full_match(r.ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(r.ship_date, '%m/%d/%Y') IS NOT NULL
    AND regexp_full_match(r.sales, '-?[0-9]+(\.[0-9]+)?') AND try_cast(r.sales AS DECIMAL(12,4)) IS NOT NULL
    AND regexp_full_match(r.profit, '-?[0-9]+(\.[0-9]+)?') AND try_cast(r.profit AS DECIMAL(12,4)) IS NOT NULL
    AND regexp_full_match(r.discount, '-?[0-9]+(\.[0-9]+)?') AND try_cast(r.discount AS DECIMAL(5,4)) IS NOT NULL
    AND regexp_full_match(r.quantity, '-?[0-9]+') AND try_cast(r.quantity AS SMALLINT) IS NOT NULL
),
upd_lines AS (
  SELECT row_id, order_id,
         CAST(strptime(order_date, '%m/%d/%Y') AS DATE) AS order_date,
         CAST(strptime(ship_date, '%m/%d/%Y') AS DATE) AS ship_date,
         ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region,
         product_id, category, sub_category, product_name,
         CAST(sales AS DECIMAL(12,4)) AS sales, CAST(quantity AS SMALLINT) AS quantity,
         CAST(discount AS DECIMAL(5,4)) AS discount, CAST(profit AS DECIMAL(12,4)) AS profit
  FROM upd_checked_lines
),
all_lines AS (SELECT * FROM valid_lines UNION ALL SELECT * FROM upd_lines),
dim_date2 AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(isodow(d) AS SMALLINT) AS day_of_week, dayname(d) AS day_name,
         CAST(day(d) AS SMALLINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
         CAST(weekofyear(d) AS SMALLINT) AS week_of_year, CAST(month(d) AS SMALLINT) AS month_num,
         monthname(d) AS month_name, CAST(quarter(d) AS SMALLINT) AS quarter,
         CAST(year(d) AS SMALLINT) AS year, isodow(d) >= 6 AS is_weekend
  FROM (SELECT order_date AS d FROM all_lines UNION SELECT ship_date AS d FROM all_lines)
),
upd_customers AS (
  SELECT customer_id, min(row_id) AS first_row_id, arg_min(customer_name, row_id) AS customer_name,
         arg_min(segment, row_id) AS segment FROM upd_lines GROUP BY customer_id
),
dim_customer2 AS (
  SELECT c.customer_key, c.customer_id, coalesce(u.customer_name, c.customer_name) AS customer_name,
         coalesce(u.segment, c.segment) AS segment
  FROM dim_customer c LEFT JOIN upd_customers u ON u.customer_id = c.customer_id
  UNION ALL
  SELECT CAST((SELECT max(customer_key) FROM dim_customer) + row_number() OVER (ORDER BY u.first_row_id) AS BIGINT),
         u.customer_id, u.customer_name, u.segment
  FROM upd_customers u WHERE u.customer_id NOT IN (SELECT customer_id FROM dim_customer)
),
upd_products AS (
  SELECT product_id, product_name, min(row_id) AS first_row_id, arg_min(category, row_id) AS category,
         arg_min(sub_category, row_id) AS sub_category FROM upd_lines GROUP BY product_id, product_name
),
dim_product2 AS (
  SELECT p.product_key, p.product_id, p.product_name, coalesce(u.category, p.category) AS category,
         coalesce(u.sub_category, p.sub_category) AS sub_category
  FROM dim_product p LEFT JOIN upd_products u ON u.product_id = p.product_id AND u.product_name = p.product_name
  UNION ALL
  SELECT CAST((SELECT max(product_key) FROM dim_product) + row_number() OVER (ORDER BY u.first_row_id) AS BIGINT),
         u.product_id, u.product_name, u.category, u.sub_category
  FROM upd_products u ANTI JOIN dim_product p ON p.product_id = u.product_id AND p.product_name = u.product_name
),
upd_places AS (
  SELECT postal_code, city, min(row_id) AS first_row_id, arg_min(state, row_id) AS state,
         arg_min(region, row_id) AS region, arg_min(country, row_id) AS country
  FROM upd_lines GROUP BY postal_code, city
),
dim_geography2 AS (
  SELECT g.geography_key, g.postal_code, g.city, coalesce(u.state, g.state) AS state,
         coalesce(u.region, g.region) AS region, coalesce(u.country, g.country) AS country
  FROM dim_geography g LEFT JOIN upd_places u ON u.postal_code = g.postal_code AND u.city = g.city
  UNION ALL
  SELECT CAST((SELECT max(geography_key) FROM dim_geography) + row_number() OVER (ORDER BY u.first_row_id) AS BIGINT),
         u.postal_code, u.city, u.state, u.region, u.country
  FROM upd_places u ANTI JOIN dim_geography g ON g.postal_code = u.postal_code AND g.city = u.city
),
dim_ship_mode2 AS (
  SELECT ship_mode_key, ship_mode FROM dim_ship_mode
  UNION ALL
  SELECT CAST((SELECT max(ship_mode_key) FROM dim_ship_mode) + row_number() OVER (ORDER BY first_row_id) AS BIGINT),
         ship_mode
  FROM (SELECT ship_mode, min(row_id) AS first_row_id FROM upd_lines
        WHERE ship_mode NOT IN (SELECT ship_mode FROM dim_ship_mode) GROUP BY ship_mode)
),
upd_facts AS (
  SELECT l.row_id AS source_row_id, l.order_id,
         CAST(year(l.order_date) * 10000 + month(l.order_date) * 100 + day(l.order_date) AS INTEGER) AS order_date_key,
         CAST(year(l.ship_date) * 10000 + month(l.ship_date) * 100 + day(l.ship_date) AS INTEGER) AS ship_date_key,
         c.customer_key, p.product_key, g.geography_key, s.ship_mode_key,
         l.sales, l.quantity, l.discount, l.profit,
         CAST(date_diff('day', l.order_date, l.ship_date) AS SMALLINT) AS days_to_ship
  FROM upd_lines l
  JOIN dim_customer2 c ON c.customer_id = l.customer_id
  JOIN dim_product2 p ON p.product_id = l.product_id AND p.product_name = l.product_name
  JOIN dim_geography2 g ON g.postal_code = l.postal_code AND g.city = l.city
  JOIN dim_ship_mode2 s ON s.ship_mode = l.ship_mode
),
fact_order_lines2 AS (
  SELECT f.order_line_key, u.* FROM upd_facts u JOIN fact_order_lines f ON f.source_row_id = u.source_row_id
  UNION ALL
  SELECT f.* FROM fact_order_lines f ANTI JOIN upd_facts u ON u.source_row_id = f.source_row_id
  UNION ALL
  SELECT CAST((SELECT max(order_line_key) FROM fact_order_lines) + row_number() OVER (ORDER BY u.source_row_id) AS BIGINT),
         u.* FROM upd_facts u ANTI JOIN fact_order_lines f ON f.source_row_id = u.source_row_id
),
