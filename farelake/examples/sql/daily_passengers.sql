SELECT pickup_day, sum(passenger_count)::INT AS passengers
FROM ($measured_silver)
GROUP BY pickup_day
