SELECT
    (pickup_datetime AT TIME ZONE 'UTC')::DATE AS pickup_day,
    count(*) AS bronze_rows,
    count(*) AS silver_rows,
    round(sum(totalamount) FILTER (isfinite(totalamount)), 2) AS bronze_amount,
    bronze_amount AS silver_amount
FROM (SELECT $silver_columns, totalamount FROM bronze_taxi)
GROUP BY pickup_day
