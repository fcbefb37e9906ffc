SELECT *, false AS inserted FROM silver_taxi
UNION ALL
SELECT *, TIMESTAMPTZ '2024-04-15 00:00:00+00', true
FROM (
    SELECT $silver_columns FROM trip_archive
    EXCEPT
    SELECT * EXCLUDE (ingestion_date) FROM silver_taxi
)
