WITH trips AS (
    SELECT *, list_filter([
        fareamount, extra, mtatax,
        try_cast(regexp_extract(improvementsurcharge, '^ *-?[0-9]{1,9}(\.[0-9]+)? *$') AS DOUBLE),
        tipamount, tollsamount
    ], lambda part: isfinite(part)) AS parts, coalesce(list_sum(parts), 0) AS expected
    FROM trip_archive
    WHERE isfinite(totalamount)
)
SELECT
    trip_id,
    vendorid AS vendor_id,
    totalamount AS total_amount,
    round(expected, 2) AS expected_total,
    round(totalamount - expected, 2) AS difference,
    (6 - len(parts))::INT AS missing_components
FROM trips
WHERE abs(totalamount - expected) > 0.005
