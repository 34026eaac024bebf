-- needs: incremental_ctes
-- Stored customers whose segment or name changed.
SELECT b.customer_key, b.customer_id, b.segment AS old_segment, a.segment AS new_segment,
       b.customer_name AS old_name, a.customer_name AS new_name
FROM dim_customer b JOIN dim_customer2 a ON a.customer_id = b.customer_id
WHERE a.segment IS DISTINCT FROM b.segment OR a.customer_name IS DISTINCT FROM b.customer_name
