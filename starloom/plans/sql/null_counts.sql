-- Nulls and empty strings per column of the raw extract.
SELECT 'row_id' AS column_name, CAST(count(*) FILTER (WHERE row_id IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS empty_count FROM order_lines
UNION ALL
SELECT column_name, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE value = '') AS BIGINT)
FROM order_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY column_name
