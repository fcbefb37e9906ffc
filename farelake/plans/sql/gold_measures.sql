-- Gold's three totals, from the columns of silver.
round(sum(total_amount_incl_tax_tip_tolls), 2) AS total_amount_per_vendor,
round(sum(trip_distance), 2) AS total_trip_distance,
sum(passenger_count)::INT AS total_passengers
