SELECT $bronze_columns
FROM ($parsed_messages)
WHERE enqueued_time >= TIMESTAMPTZ '2024-04-03 00:00:00+00'
