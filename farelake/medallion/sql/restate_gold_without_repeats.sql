WITH trips AS (
    SELECT * EXCLUDE (ingestion_date), min(ingestion_date) AS first_ingested, count(*) AS copies
    FROM silver_taxi
    GROUP BY ALL
)
SELECT
    vendor_id,
    $gold_measures,
    max(first_ingested) AS ingestion_date,
    sum(copies - 1)::BIGINT AS rows_removed,
    round(sum(total_amount_incl_tax_tip_tolls * copies), 2) AS amount_before
FROM trips
GROUP BY vendor_id
