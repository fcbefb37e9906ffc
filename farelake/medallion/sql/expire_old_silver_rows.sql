SELECT
    vendor_id,
    $gold_measures,
    count(*) FILTER (kept) AS rows_kept,
    min(ingestion_date) FILTER (kept) AS oldest_kept
FROM (SELECT *, ingestion_date >= TIMESTAMPTZ '2024-02-15 00:00:00+00' AS kept FROM silver_taxi)
GROUP BY vendor_id
