SELECT partition_key, max(enqueued_time) AS last_seen
FROM trip_messages
GROUP BY partition_key
