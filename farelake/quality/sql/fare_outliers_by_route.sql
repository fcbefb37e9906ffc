WITH trips AS (
    SELECT trip_id, pulocationid, dolocationid, fareamount
    FROM trip_archive
    WHERE isfinite(fareamount) AND fareamount > 0
),
routes AS (
    SELECT
        pulocationid,
        dolocationid,
        count(*) AS n,
        list(fareamount ORDER BY fareamount) AS fares,
        fares[ceil(0.25 * n)::BIGINT] AS q1,
        fares[ceil(0.5 * n)::BIGINT] AS median_fare,
        fares[ceil(0.75 * n)::BIGINT] AS q3
    FROM trips
    GROUP BY pulocationid, dolocationid
)
SELECT trips.*, n AS route_trips, median_fare, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM trips JOIN routes USING (pulocationid, dolocationid)
WHERE fareamount - upper_fence > 0.001
