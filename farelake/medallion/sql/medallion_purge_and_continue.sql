SELECT
    vendor_id,
    $gold_measures,
    count(*) FILTER (enqueued_time >= TIMESTAMPTZ '2024-04-04 00:00:00+00') AS bronze_rows,
    bronze_rows AS silver_rows
FROM ($silver_messages)
GROUP BY vendor_id
QUALIFY sum(bronze_rows) OVER () > 0
