SELECT
    publisher,
    epoch_ms(tpepdropoffdatetime) AT TIME ZONE 'UTC' AS dropoff_time,
    vendorid AS vendor_id,
    dolocationid AS zone_id,
    endlon AS lon,
    endlat AS lat,
    enqueued_time
FROM ($parsed_messages)
WHERE publisher IS NOT NULL AND tpepdropoffdatetime BETWEEN 1 AND epoch_us(enqueued_time) // 1000
QUALIFY row_number() OVER (
    PARTITION BY publisher
    ORDER BY tpepdropoffdatetime DESC, enqueued_time DESC, sequence_number DESC, partition_id DESC
) = 1
