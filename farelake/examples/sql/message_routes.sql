SELECT partition_id, sequence_number, pulocationid, dolocationid
FROM ($parsed_messages)
