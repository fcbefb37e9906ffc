SELECT $bronze_columns
FROM ($parsed_messages)
