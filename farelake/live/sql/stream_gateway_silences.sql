WITH heard AS (
    SELECT
        partition_key,
        enqueued_time AS silent_from,
        lead(enqueued_time) OVER (PARTITION BY partition_key ORDER BY enqueued_time) AS resumed_at,
        coalesce(resumed_at, max(enqueued_time) OVER ()) AS silent_until,
        epoch_us(silent_until) - epoch_us(enqueued_time) AS silence
    FROM (SELECT DISTINCT partition_key, enqueued_time FROM trip_messages)
)
SELECT partition_key, silent_from, resumed_at, silence // 1000000 AS silent_seconds
FROM heard
WHERE partition_key IS NOT NULL AND silence > 3600000000
