SELECT
    vendor_id,
    $gold_measures,
    count(*) AS bronze_rows,
    count(*) FILTER (enqueued_time >= TIMESTAMPTZ '2024-04-03 00:00:00+00') AS silver_rows
FROM ($silver_messages)
GROUP BY vendor_id
