WITH trips AS (
    SELECT
        *,
        lower(trim(paymenttype, ' ')) AS code,
        CASE WHEN code IN ('1', 'card') THEN 'card' WHEN code IN ('2', 'cash') THEN 'cash'
            ELSE 'other' END AS payment
    FROM trip_archive
    WHERE isfinite(fareamount) AND fareamount > 0
)
SELECT
    vendorid AS vendor_id,
    payment,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY vendorid) AS trip_share,
    round(sum(fareamount), 2) AS fares,
    round(sum(tipamount) FILTER (isfinite(tipamount)), 2) AS tips,
    round(sum(tollsamount) FILTER (isfinite(tollsamount)), 2) AS tolls,
    sum(tipamount) FILTER (isfinite(tipamount)) / sum(fareamount) AS tip_rate
FROM trips
GROUP BY vendorid, payment
