-- The count can only peak at a pickup or at the start of an hour.
WITH trips AS (
    SELECT epoch(pickup_datetime) AS pickup, epoch(dropoff_datetime) AS dropoff
    FROM ($measured_silver)
    WHERE minutes > 0 AND minutes <= 360
),
instants AS (
    SELECT pickup AS instant FROM trips
    UNION
    SELECT (floor(pickup / 3600) + unnest(range(7))) * 3600 FROM trips
),
counted AS (
    SELECT instant, count(*) AS under_way
    FROM instants JOIN trips ON pickup <= instant AND instant < dropoff
    GROUP BY instant
)
SELECT
    to_timestamp(floor(instant / 3600) * 3600) AS hour_start,
    max(under_way) AS peak_trips,
    to_timestamp(first(instant ORDER BY under_way DESC, instant)) AS peak_at
FROM counted
GROUP BY hour_start
