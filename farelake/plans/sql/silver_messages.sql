-- Every message as a silver row, with its envelope.
SELECT $silver_columns, enqueued_time, publisher, body
FROM ($parsed_messages)
