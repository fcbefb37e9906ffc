SELECT
    vendor_id,
    ingestion_date,
    lead(ingestion_date) OVER so_far AS valid_until,
    round(sum(sum(total_amount_incl_tax_tip_tolls)) OVER so_far, 2) AS total_amount_per_vendor,
    round(sum(sum(trip_distance)) OVER so_far, 2) AS total_trip_distance,
    (sum(sum(passenger_count)) OVER so_far)::INT AS total_passengers
FROM silver_taxi
GROUP BY vendor_id, ingestion_date
WINDOW so_far AS (PARTITION BY vendor_id ORDER BY ingestion_date)
