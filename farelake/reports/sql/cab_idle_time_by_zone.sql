WITH trips AS (
    SELECT *
    FROM trip_archive
    WHERE publisher IS NOT NULL
        AND tpepdropoffdatetime::HUGEINT - tpeppickupdatetime BETWEEN 1 AND 6 * 3600000
    QUALIFY trip_id
        = min(trip_id) OVER (PARTITION BY publisher, tpeppickupdatetime, tpepdropoffdatetime)
),
pauses AS (
    SELECT
        dolocationid AS zone_id,
        (lead(tpeppickupdatetime::HUGEINT) OVER cab - tpepdropoffdatetime) / 60000 AS minutes,
        lead(pulocationid) OVER cab AS next_zone
    FROM trips
    WINDOW cab AS (PARTITION BY publisher ORDER BY tpeppickupdatetime, tpepdropoffdatetime)
)
SELECT
    zone_id,
    count(*) AS waits,
    avg(minutes) AS mean_minutes,
    list(minutes ORDER BY minutes)[ceil(0.5 * waits)::BIGINT] AS median_minutes,
    count(*) FILTER (next_zone = zone_id) AS same_zone_waits
FROM pauses
WHERE minutes BETWEEN 0 AND 120
GROUP BY zone_id
