-- Shipping speed per ship mode.
SELECT s.ship_mode, CAST(count(f.order_line_key) AS BIGINT) AS lines,
       CAST(avg(f.days_to_ship) AS DOUBLE) AS avg_days_to_ship,
       min(f.days_to_ship) AS min_days, max(f.days_to_ship) AS max_days,
       CAST(count(*) FILTER (WHERE f.days_to_ship < 0) AS BIGINT) AS negative_lines
FROM dim_ship_mode s LEFT JOIN fact_order_lines f ON f.ship_mode_key = s.ship_mode_key
GROUP BY s.ship_mode ORDER BY s.ship_mode
