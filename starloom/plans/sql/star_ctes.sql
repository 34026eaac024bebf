-- The star over order_lines: valid lines, five dimensions and the fact table.
raw_rows AS (SELECT DISTINCT * FROM order_lines),
line_copies AS (SELECT row_id, count(*) AS copies FROM raw_rows GROUP BY row_id),
checked_lines AS (
  SELECT r.*
  FROM raw_rows r JOIN line_copies c ON c.row_id = r.row_id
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
valid_lines AS (
  SELECT row_id, order_id,
         CAST(strptime(order_date, '%m/%d/%Y') AS DATE) AS order_date,
         CAST(strptime(ship_date, '%m/%d/%Y') AS DATE) AS ship_date,
         ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region,
         product_id, category, sub_category, product_name,
         CAST(sales AS DECIMAL(12,4)) AS sales, CAST(quantity AS SMALLINT) AS quantity,
         CAST(discount AS DECIMAL(5,4)) AS discount, CAST(profit AS DECIMAL(12,4)) AS profit
  FROM checked_lines
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(isodow(d) AS SMALLINT) AS day_of_week, dayname(d) AS day_name,
         CAST(day(d) AS SMALLINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
         CAST(weekofyear(d) AS SMALLINT) AS week_of_year, CAST(month(d) AS SMALLINT) AS month_num,
         monthname(d) AS month_name, CAST(quarter(d) AS SMALLINT) AS quarter,
         CAST(year(d) AS SMALLINT) AS year, isodow(d) >= 6 AS is_weekend
  FROM (SELECT order_date AS d FROM valid_lines UNION SELECT ship_date AS d FROM valid_lines)
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row_id) AS BIGINT) AS customer_key,
         customer_id, customer_name, segment
  FROM (SELECT customer_id, min(row_id) AS first_row_id,
               arg_min(customer_name, row_id) AS customer_name, arg_min(segment, row_id) AS segment
        FROM valid_lines GROUP BY customer_id)
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row_id) AS BIGINT) AS product_key,
         product_id, product_name, category, sub_category
  FROM (SELECT product_id, product_name, min(row_id) AS first_row_id,
               arg_min(category, row_id) AS category, arg_min(sub_category, row_id) AS sub_category
        FROM valid_lines GROUP BY product_id, product_name)
),
dim_geography AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row_id) AS BIGINT) AS geography_key,
         postal_code, city, state, region, country
  FROM (SELECT postal_code, city, min(row_id) AS first_row_id, arg_min(state, row_id) AS state,
               arg_min(region, row_id) AS region, arg_min(country, row_id) AS country
        FROM valid_lines GROUP BY postal_code, city)
),
dim_ship_mode AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row_id) AS BIGINT) AS ship_mode_key, ship_mode
  FROM (SELECT ship_mode, min(row_id) AS first_row_id FROM valid_lines GROUP BY ship_mode)
),
fact_order_lines AS (
  SELECT CAST(row_number() OVER (ORDER BY l.row_id) AS BIGINT) AS order_line_key,
         l.row_id AS source_row_id, l.order_id,
         CAST(year(l.order_date) * 10000 + month(l.order_date) * 100 + day(l.order_date) AS INTEGER) AS order_date_key,
         CAST(year(l.ship_date) * 10000 + month(l.ship_date) * 100 + day(l.ship_date) AS INTEGER) AS ship_date_key,
         c.customer_key, p.product_key, g.geography_key, s.ship_mode_key,
         l.sales, l.quantity, l.discount, l.profit,
         CAST(date_diff('day', l.order_date, l.ship_date) AS SMALLINT) AS days_to_ship
  FROM valid_lines l
  JOIN dim_customer c ON c.customer_id = l.customer_id
  JOIN dim_product p ON p.product_id = l.product_id AND p.product_name = l.product_name
  JOIN dim_geography g ON g.postal_code = l.postal_code AND g.city = l.city
  JOIN dim_ship_mode s ON s.ship_mode = l.ship_mode
),
