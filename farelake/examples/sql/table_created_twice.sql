SELECT *
FROM bronze_taxi
