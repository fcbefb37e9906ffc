WITH trips AS (
    SELECT DISTINCT publisher, tpeppickupdatetime AS pickup, tpepdropoffdatetime AS dropoff
    FROM ($parsed_messages)
    WHERE tpepdropoffdatetime::HUGEINT - tpeppickupdatetime BETWEEN 1 AND 6 * 3600000
)
SELECT
    publisher,
    a.pickup AS first_pickup,
    a.dropoff AS first_dropoff,
    b.pickup AS second_pickup,
    b.dropoff AS second_dropoff,
    least(a.dropoff, b.dropoff) - b.pickup AS overlap_millis
FROM trips AS a JOIN trips AS b USING (publisher)
WHERE (a.pickup, a.dropoff) < (b.pickup, b.dropoff) AND b.pickup < a.dropoff
