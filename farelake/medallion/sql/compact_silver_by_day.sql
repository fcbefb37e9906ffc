-- Without file_count, which depends on the size of a day.
SELECT
    pickup_day,
    count(*) AS row_count,
    count(DISTINCT ingestion_date) AS source_batches,
    round(sum(total), 2) AS amount
FROM ($measured_silver)
GROUP BY pickup_day
