SELECT vendor_id, $gold_measures, count(*) AS trips
FROM (SELECT DISTINCT * EXCLUDE (enqueued_time) FROM ($silver_messages))
GROUP BY vendor_id
