-- Without ingestion_date, which is the time of the run.
SELECT $silver_columns
FROM bronze_taxi
