-- Silver's seven trip columns, from the columns of bronze.
vendorid AS vendor_id,
CASE WHEN tpeppickupdatetime // 1000 BETWEEN -62135596800 AND 253402300799
    THEN to_timestamp(tpeppickupdatetime // 1000) END AS pickup_datetime,
CASE WHEN tpepdropoffdatetime // 1000 BETWEEN -62135596800 AND 253402300799
    THEN to_timestamp(tpepdropoffdatetime // 1000) END AS dropoff_datetime,
passengercount AS passenger_count,
tripdistance AS trip_distance,
fareamount AS fair_amount,
totalamount AS total_amount_incl_tax_tip_tolls
