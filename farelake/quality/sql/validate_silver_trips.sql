SELECT * EXCLUDE (pickup_day, minutes, total, miles, fare), concat_ws(
    ',',
    if(vendor_id IS NULL OR minutes + passenger_count + miles + fare + total IS NULL,
        'missing_value', NULL),
    if(minutes <= 0 OR minutes > 360, 'bad_duration', NULL),
    if(epoch(ingestion_date) - epoch(pickup_datetime) NOT BETWEEN 0 AND 720 * 3600,
        'bad_clock', NULL),
    if(miles <= 0 OR miles > 200, 'bad_distance', NULL),
    if(passenger_count NOT BETWEEN 1 AND 8, 'bad_passengers', NULL),
    if(fare < 0 OR total < 0, 'negative_amount', NULL)
) AS broken_rules
FROM (SELECT *, if(isfinite(fair_amount), fair_amount, NULL) AS fare FROM ($measured_silver))
WHERE broken_rules <> ''
