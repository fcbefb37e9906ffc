WITH trips AS (
    SELECT
        total,
        floor(pickup / 3600000) * 3600 AS hour_second,
        epoch(enqueued_time) >= hour_second + 3 * 3600 AS late
    FROM ($timed_messages)
)
SELECT
    to_timestamp(hour_second) AS hour_start,
    count(*) FILTER (NOT late) AS on_time_trips,
    round(sum(total) FILTER (NOT late), 2) AS on_time_amount,
    count(*) FILTER (late) AS late_trips,
    round(sum(total) FILTER (late), 2) AS late_amount
FROM trips
GROUP BY hour_second
