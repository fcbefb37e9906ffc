SELECT vendor_id, $gold_measures, count(*) AS bronze_rows, count(*) AS silver_rows
FROM ($silver_messages)
WHERE (vendor_id IN ('17', 'KQX') AND enqueued_time < TIMESTAMPTZ '2024-04-04 00:00:00+00')
    IS NOT TRUE
GROUP BY vendor_id
