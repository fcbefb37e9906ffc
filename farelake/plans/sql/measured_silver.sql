-- Silver with each trip's UTC day, its minutes, and its total and distance where they are finite.
SELECT
    *,
    (pickup_datetime AT TIME ZONE 'UTC')::DATE AS pickup_day,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000 AS minutes,
    if(isfinite(total_amount_incl_tax_tip_tolls), total_amount_incl_tax_tip_tolls, NULL) AS total,
    if(isfinite(trip_distance), trip_distance, NULL) AS miles
FROM silver_taxi
