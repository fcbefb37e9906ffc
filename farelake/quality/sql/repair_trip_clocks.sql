WITH clocks AS (
    SELECT
        *,
        [tpeppickupdatetime, tpepdropoffdatetime]::HUGEINT[] AS sent,
        epoch_ms(enqueued_time) AS enqueued,
        enqueued - 30 * 86400000::BIGINT AS earliest,
        enqueued + 86400000 AS latest
    FROM ($parsed_messages)
), readings AS (
    SELECT
        *,
        [CASE
            WHEN t IS NULL OR t BETWEEN earliest AND latest THEN {'unit': NULL, 'instant': t}
            WHEN t * 1000 BETWEEN earliest AND latest THEN {'unit': 'seconds', 'instant': t * 1000}
            WHEN t // 1000 BETWEEN earliest AND latest
                THEN {'unit': 'microseconds', 'instant': t // 1000}
            ELSE {'unit': 'unknown', 'instant': NULL}
        END FOR t IN sent] AS reading
    FROM clocks
), trips AS (
    SELECT
        *,
        reading[1].unit AS first_unit,
        reading[2].unit AS second_unit,
        reading[2].instant - reading[1].instant AS duration,
        CASE
            WHEN 'unknown' IS DISTINCT FROM first_unit AND 'unknown' IS DISTINCT FROM second_unit
                AND coalesce(duration BETWEEN 1 AND 6 * 3600000, true)
                THEN if(first_unit <> second_unit, 'mixed', coalesce(first_unit, second_unit))
            WHEN first_unit = 'unknown' AND second_unit = 'unknown'
                AND sent[2] - sent[1] BETWEEN 1 AND 6 * 3600000 THEN 'offset'
            ELSE 'unknown'
        END AS fault,
        CASE fault
            WHEN 'offset' THEN [enqueued - sent[2] + sent[1], enqueued]
            WHEN 'unknown'
                THEN [if(first_unit IS NULL, sent[1], NULL), if(second_unit IS NULL, sent[2], NULL)]
            ELSE [reading[1].instant, reading[2].instant]
        END::BIGINT[] AS repaired
    FROM readings
)
SELECT
    partition_id,
    sequence_number,
    publisher,
    if(second_unit IS NULL, 'pickup', if(first_unit IS NULL, 'dropoff', 'both')) AS wrong_time,
    fault,
    epoch_ms(repaired[1]) AT TIME ZONE 'UTC' AS pickup_datetime,
    epoch_ms(repaired[2]) AT TIME ZONE 'UTC' AS dropoff_datetime
FROM trips
WHERE coalesce(first_unit, second_unit) IS NOT NULL
