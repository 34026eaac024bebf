-- One row per failing (row_id, column) with its reason.
SELECT row_id, column_name,
       CASE WHEN variants > 1 THEN 'conflict' ELSE reason END AS reason,
       CASE WHEN variants > 1 THEN NULL ELSE value END AS value
FROM (
  SELECT row_id, column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS variants,
         any_value(value) AS value,
         any_value(CASE
           WHEN value IS NULL OR value = '' THEN 'missing'
           WHEN column_name IN ('order_date', 'ship_date')
                AND NOT (regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         AND try_strptime(value, '%m/%d/%Y') IS NOT NULL) THEN 'bad_date'
           WHEN column_name IN ('sales', 'profit', 'discount') AND NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
           WHEN column_name IN ('sales', 'profit') AND try_cast(value AS DECIMAL(12,4)) IS NULL THEN 'out_of_range'
           WHEN column_name = 'discount' AND try_cast(value AS DECIMAL(5,4)) IS NULL THEN 'out_of_range'
           WHEN column_name = 'quantity' AND NOT regexp_full_match(value, '-?[0-9]+') THEN 'bad_number'
           WHEN column_name = 'quantity' AND try_cast(value AS SMALLINT) IS NULL THEN 'out_of_range'
         END) AS reason
  FROM raw_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
  GROUP BY row_id, column_name
)
WHERE variants > 1 OR reason IS NOT NULL
