SELECT *, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS ingestion_date
FROM bronze_taxi
