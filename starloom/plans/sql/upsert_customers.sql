-- needs: incremental_ctes
-- Customers after the second extract.
SELECT * FROM dim_customer2
