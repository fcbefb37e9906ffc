SELECT
    partition_id,
    sequence_number + 1 AS first_missing,
    lead(sequence_number) OVER ascending - 1 AS last_missing,
    last_missing - sequence_number AS missing_count,
    enqueued_time AS time_before,
    lead(enqueued_time) OVER ascending AS time_after
FROM (SELECT DISTINCT partition_id, sequence_number, enqueued_time FROM trip_messages)
WINDOW ascending AS (PARTITION BY partition_id ORDER BY sequence_number)
QUALIFY missing_count > 0
