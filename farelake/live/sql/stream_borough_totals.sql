SELECT
    origin.borough AS pickup_borough,
    destination.borough AS dropoff_borough,
    count(*) AS trips,
    round(sum(totalamount) FILTER (isfinite(totalamount)), 2) AS amount,
    round(sum(tripdistance) FILTER (isfinite(tripdistance)), 2) AS distance
FROM ($parsed_messages)
LEFT JOIN taxi_zones AS origin ON origin.location_id = pulocationid
LEFT JOIN taxi_zones AS destination ON destination.location_id = dolocationid
GROUP BY pickup_borough, dropoff_borough
