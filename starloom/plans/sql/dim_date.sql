-- The dim_date table of a full load.
SELECT * FROM dim_date
