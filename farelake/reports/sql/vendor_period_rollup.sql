SELECT
    CASE grouping(vendor_id, pickup_month, pickup_day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'vendor' ELSE 'all'
    END AS grain,
    vendor_id,
    pickup_month,
    pickup_day,
    count(*) AS trips,
    round(sum(total), 2) AS amount,
    round(sum(miles), 2) AS distance,
    sum(passenger_count)::BIGINT AS passengers
FROM (SELECT *, date_trunc('month', pickup_day)::DATE AS pickup_month FROM ($measured_silver))
GROUP BY ROLLUP (vendor_id, pickup_month, pickup_day)
