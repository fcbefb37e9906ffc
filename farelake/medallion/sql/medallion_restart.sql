SELECT
    vendor_id,
    $gold_measures,
    count(*) FILTER (enqueued_time < TIMESTAMPTZ '2024-04-04 00:00:00+00') AS rows_at_stop,
    count(*) AS bronze_rows,
    count(*) AS silver_rows
FROM ($silver_messages)
GROUP BY vendor_id
