WITH routes AS (
    SELECT
        (enqueued_time AT TIME ZONE 'UTC')::DATE AS feed_day,
        pulocationid AS from_zone,
        dolocationid AS to_zone,
        count(*) AS trips
    FROM ($parsed_messages)
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    feed_day,
    row_number() OVER (PARTITION BY feed_day ORDER BY trips DESC, from_zone, to_zone)::INT AS place,
    from_zone,
    to_zone,
    trips
FROM routes
QUALIFY place <= 10
