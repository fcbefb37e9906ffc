SELECT vendor_id, $gold_measures, max(enqueued_time) AS ingestion_date
FROM ($silver_messages)
GROUP BY vendor_id
