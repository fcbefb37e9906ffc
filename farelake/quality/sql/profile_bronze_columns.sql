WITH cells(column_name, text, size) AS (
    SELECT 'vendorid', vendorid, length(vendorid)::DOUBLE FROM bronze_taxi
    UNION ALL
    SELECT 'tpeppickupdatetime', tpeppickupdatetime::TEXT, tpeppickupdatetime FROM bronze_taxi
    UNION ALL
    SELECT 'tpepdropoffdatetime', tpepdropoffdatetime::TEXT, tpepdropoffdatetime FROM bronze_taxi
    UNION ALL
    SELECT 'passengercount', passengercount::TEXT, passengercount FROM bronze_taxi
    UNION ALL
    SELECT 'tripdistance', (tripdistance + 0.0)::TEXT, tripdistance FROM bronze_taxi
    UNION ALL
    SELECT 'fareamount', (fareamount + 0.0)::TEXT, fareamount FROM bronze_taxi
    UNION ALL
    SELECT 'totalamount', (totalamount + 0.0)::TEXT, totalamount FROM bronze_taxi
)
SELECT
    column_name,
    count(*) AS row_count,
    count(*) FILTER (size IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(size)) AS non_finite_count,
    count(DISTINCT text) FILTER (isfinite(size)) AS distinct_count,
    min(size) FILTER (isfinite(size)) AS min_value,
    max(size) FILTER (isfinite(size)) AS max_value,
    avg(size) FILTER (isfinite(size)) AS mean_value
FROM cells
GROUP BY column_name
