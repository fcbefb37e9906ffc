WITH flows AS (
    SELECT
        pulocationid AS from_zone,
        dolocationid AS to_zone,
        count(*) AS trips,
        round(sum(totalamount) FILTER (isfinite(totalamount)), 2) AS amount,
        list(minutes ORDER BY minutes) FILTER (minutes BETWEEN 1 AND 360) AS durations
    FROM (
        SELECT *, (tpepdropoffdatetime::HUGEINT - tpeppickupdatetime) / 60000 AS minutes
        FROM trip_archive
    )
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY from_zone, to_zone
)
SELECT
    flows.from_zone,
    flows.to_zone,
    origin.zone_name AS from_name,
    destination.zone_name AS to_name,
    flows.trips,
    flows.trips - coalesce(back.trips, 0) AS net_trips,
    flows.amount,
    flows.durations[ceil(0.5 * len(flows.durations))::BIGINT] AS median_minutes
FROM flows
LEFT JOIN flows AS back ON back.from_zone = flows.to_zone AND back.to_zone = flows.from_zone
LEFT JOIN taxi_zones AS origin ON origin.location_id = flows.from_zone
LEFT JOIN taxi_zones AS destination ON destination.location_id = flows.to_zone
