-- The dim_product table of a full load.
SELECT * FROM dim_product
