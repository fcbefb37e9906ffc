SELECT
    vendor_id,
    row_number() OVER (
        PARTITION BY vendor_id ORDER BY total DESC, pickup_datetime NULLS LAST, ingestion_date
    )::INT AS place,
    total AS amount,
    pickup_datetime,
    ingestion_date,
    total / sum(total) OVER (PARTITION BY vendor_id) AS revenue_share
FROM ($measured_silver)
WHERE total > 0
QUALIFY place <= 5
