WITH layers(layer, definitions, rows_before) AS (
    SELECT 'bronze', [
        'vendorID string', 'tpepPickupDateTime bigint', 'tpepDropoffDateTime bigint',
        'passengerCount int', 'tripDistance double', 'fareAmount double', 'totalAmount double'
    ], count(*) FROM bronze_taxi
    UNION ALL
    SELECT 'silver', [
        'vendor_Id string', 'pickup_Datetime timestamp', 'dropoff_Datetime timestamp',
        'passenger_Count int', 'trip_Distance double', 'fair_Amount double',
        'total_Amount_Incl_Tax_Tip_Tolls double', 'ingestion_Date timestamp'
    ], count(*) FROM silver_taxi
    UNION ALL
    SELECT 'gold', [
        'vendor_Id string', 'Total_amount_per_vendor double', 'Total_trip_distance double',
        'Total_passengers int', 'ingestion_Date timestamp'
    ], count(*) FROM (SELECT DISTINCT vendor_id FROM silver_taxi)
)
SELECT
    layer,
    generate_subscripts(definitions, 1)::INT AS ordinal,
    split_part(unnest(definitions), ' ', 1) AS column_name,
    split_part(unnest(definitions), ' ', 2) AS data_type,
    rows_before,
    0::BIGINT AS rows_after
FROM layers
