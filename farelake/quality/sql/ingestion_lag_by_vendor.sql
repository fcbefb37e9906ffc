WITH vendors AS (
    SELECT
        vendor_id,
        count(*) FILTER (lag >= 0) AS trips,
        count(*) FILTER (lag < 0) AS future_trips,
        count(*) FILTER (lag > 3600) AS over_one_hour,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (
        SELECT vendor_id, (epoch_us(ingestion_date) - epoch_us(dropoff_datetime)) / 1000000 AS lag
        FROM silver_taxi
        WHERE dropoff_datetime IS NOT NULL
    )
    GROUP BY vendor_id
)
SELECT
    * EXCLUDE (lags),
    lags[ceil(0.5 * trips)::BIGINT] AS p50_seconds,
    lags[ceil(0.95 * trips)::BIGINT] AS p95_seconds,
    lags[ceil(0.99 * trips)::BIGINT] AS p99_seconds,
    lags[trips] AS max_seconds
FROM vendors
