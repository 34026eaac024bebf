-- The dim_ship_mode table of a full load.
SELECT * FROM dim_ship_mode
