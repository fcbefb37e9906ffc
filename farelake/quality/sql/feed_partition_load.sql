WITH hourly AS (
    SELECT
        *,
        date_trunc('hour', enqueued_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        count(partition_key) OVER (PARTITION BY partition_id, hour_start, partition_key)
            AS gateway_rows
    FROM trip_messages
)
SELECT
    partition_id,
    hour_start,
    count(*) AS deliveries,
    count(*) - count(DISTINCT sequence_number) AS redeliveries,
    sum(coalesce(octet_length(body), 0))::BIGINT AS body_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share,
    first(partition_key ORDER BY gateway_rows DESC, partition_key) AS top_gateway
FROM hourly
GROUP BY partition_id, hour_start
