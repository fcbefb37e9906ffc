SELECT
    'bronze' AS layer, vendorid AS vendor_id, tpeppickupdatetime AS pickup_millis,
    tpepdropoffdatetime AS dropoff_millis, passengercount AS passengers, tripdistance AS distance,
    fareamount AS fare, totalamount AS amount, NULL::TIMESTAMPTZ AS ingestion_date
FROM bronze_taxi
UNION ALL
SELECT
    'silver', vendor_id, epoch_ms(pickup_datetime), epoch_ms(dropoff_datetime), passenger_count,
    trip_distance, fair_amount, total_amount_incl_tax_tip_tolls, ingestion_date
FROM silver_taxi
UNION ALL
SELECT
    'gold', vendor_id, NULL, NULL, total_passengers, total_trip_distance, NULL,
    total_amount_per_vendor, ingestion_date
FROM ($gold_of_silver)
