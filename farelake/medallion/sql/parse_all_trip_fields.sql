SELECT
    partition_id,
    sequence_number,
    * EXCLUDE (
        partition_id, sequence_number, enqueued_time, partition_key, publisher, body,
        text, kind, doc
    )
FROM ($parsed_messages)
