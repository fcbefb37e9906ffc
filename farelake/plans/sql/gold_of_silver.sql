SELECT vendor_id, $gold_measures, max(ingestion_date) AS ingestion_date
FROM silver_taxi
GROUP BY vendor_id
