SELECT
    isodow(pickup_day)::INT AS day_of_week,
    hour(pickup_datetime AT TIME ZONE 'UTC')::INT AS hour_of_day,
    count(*) AS trips,
    avg(miles) AS mean_distance,
    sum(miles) / sum(minutes / 60) AS speed_mph,
    list(minutes ORDER BY minutes)[ceil(0.5 * trips)::BIGINT] AS median_minutes,
    list(minutes ORDER BY minutes)[ceil(0.9 * trips)::BIGINT] AS p90_minutes
FROM ($measured_silver)
WHERE minutes BETWEEN 1 AND 360 AND miles > 0 AND miles <= 200
GROUP BY day_of_week, hour_of_day
