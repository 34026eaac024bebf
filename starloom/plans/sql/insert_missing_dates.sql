-- needs: incremental_ctes
-- Calendar after the second extract.
SELECT * FROM dim_date2
