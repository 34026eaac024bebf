-- needs: incremental_ctes
-- Fact after the second extract.
SELECT * FROM fact_order_lines2
