-- The dim_customer table of a full load.
SELECT * FROM dim_customer
