SELECT
    vendor_id,
    date_trunc('hour', pickup_datetime AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS trips,
    $gold_measures
FROM silver_taxi
WHERE pickup_datetime IS NOT NULL
GROUP BY vendor_id, hour_start
