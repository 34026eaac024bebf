-- The fact of one uninterrupted load.
SELECT * FROM fact_order_lines
