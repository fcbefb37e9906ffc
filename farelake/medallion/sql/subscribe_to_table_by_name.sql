SELECT 'early' AS consumer, * FROM silver_taxi
UNION ALL
SELECT 'late', * FROM silver_taxi WHERE ingestion_date >= TIMESTAMPTZ '2024-02-15 00:00:00+00'
