WITH days AS (
    SELECT
        vendor_id,
        pickup_day,
        count(*) AS trips,
        count(*) / sum(count(*)) OVER (PARTITION BY pickup_day) AS trip_share,
        sum(total) AS total
    FROM ($measured_silver)
    WHERE pickup_day IS NOT NULL
    GROUP BY vendor_id, pickup_day
)
SELECT
    today.* EXCLUDE (total),
    round(today.total, 2) AS amount,
    round(sum(other.total) FILTER (other.pickup_day > today.pickup_day - 7), 2) AS amount_7_days,
    round(sum(other.total) FILTER (other.pickup_day = today.pickup_day - 7), 2)
        AS amount_week_before
FROM days AS today
JOIN days AS other
    ON other.vendor_id IS NOT DISTINCT FROM today.vendor_id
    AND other.pickup_day BETWEEN today.pickup_day - 7 AND today.pickup_day
GROUP BY ALL
