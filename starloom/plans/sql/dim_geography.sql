-- The dim_geography table of a full load.
SELECT * FROM dim_geography
