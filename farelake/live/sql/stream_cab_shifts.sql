WITH gaps AS (
    SELECT *, pickup - lag(pickup) OVER (PARTITION BY publisher ORDER BY pickup) AS gap
    FROM ($timed_messages)
    WHERE publisher IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 2 * 3600000) OVER (PARTITION BY publisher ORDER BY pickup) AS shift
    FROM gaps
)
SELECT
    publisher,
    epoch_ms(min(pickup)) AT TIME ZONE 'UTC' AS first_pickup,
    epoch_ms(max(pickup)) AT TIME ZONE 'UTC' AS last_pickup,
    count(*) AS trips,
    round(sum(total), 2) AS amount
FROM numbered
GROUP BY publisher, shift
