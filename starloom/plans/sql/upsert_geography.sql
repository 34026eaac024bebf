-- needs: incremental_ctes
-- Places after the second extract.
SELECT * FROM dim_geography2
