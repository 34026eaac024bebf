-- needs: incremental_ctes
-- Products after the second extract.
SELECT * FROM dim_product2
