SELECT $silver_columns, enqueued_time AS ingestion_date
FROM ($parsed_messages)
