-- The fact_order_lines table of a full load.
SELECT * FROM fact_order_lines
