-- Row ids delivered more than once, and whether the copies agree.
SELECT o.row_id, CAST(count(*) AS BIGINT) AS copies,
       (SELECT count(*) FROM raw_rows r WHERE r.row_id = o.row_id) = 1 AS identical
FROM order_lines o GROUP BY o.row_id HAVING count(*) > 1
