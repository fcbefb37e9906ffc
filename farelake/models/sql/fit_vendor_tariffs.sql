WITH trips AS (
    SELECT vendor_id, fair_amount AS fare, miles, minutes
    FROM ($measured_silver)
    WHERE minutes BETWEEN 1 AND 360 AND miles > 0 AND miles <= 200 AND fare > 0 AND fare <= 500
),
-- Each price is the slope of the fare on what the other factor does not explain of its own.
separated AS (
    SELECT
        *,
        miles - minutes * regr_slope(miles, minutes) OVER vendor AS own_miles,
        minutes - miles * regr_slope(minutes, miles) OVER vendor AS own_minutes
    FROM trips
    WINDOW vendor AS (PARTITION BY vendor_id)
    QUALIFY corr(miles, minutes) OVER vendor ** 2 <= 0.999
),
priced AS (
    SELECT
        *,
        regr_slope(fare, own_miles) OVER vendor AS per_mile,
        regr_slope(fare, own_minutes) OVER vendor AS per_minute,
        fare - per_mile * miles - per_minute * minutes AS rest
    FROM separated
    WINDOW vendor AS (PARTITION BY vendor_id)
),
tariffs AS (
    SELECT
        vendor_id,
        avg(rest) AS base_fare,
        avg(per_mile) AS per_mile,
        avg(per_minute) AS per_minute,
        stddev_pop(rest) AS rmse
    FROM priced
    GROUP BY vendor_id
)
SELECT vendors.*, base_fare, per_mile, per_minute, rmse
FROM (
    SELECT vendor_id, count(*) AS trips FROM trips GROUP BY vendor_id HAVING count(*) >= 30
) AS vendors
LEFT JOIN tariffs ON tariffs.vendor_id IS NOT DISTINCT FROM vendors.vendor_id
