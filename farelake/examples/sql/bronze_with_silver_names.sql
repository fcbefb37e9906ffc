SELECT
    vendorid AS vendor_id,
    tpeppickupdatetime,
    tpepdropoffdatetime,
    passengercount AS passenger_count,
    tripdistance AS trip_distance,
    fareamount AS fair_amount,
    totalamount AS total_amount_incl_tax_tip_tolls
FROM bronze_taxi
