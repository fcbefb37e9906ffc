SELECT partition_id, count(*) AS deliveries, max(sequence_number) AS last_sequence_number
FROM trip_messages
GROUP BY partition_id
