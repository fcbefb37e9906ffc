SELECT
    vendor_id,
    $gold_measures,
    CASE WHEN bool_and(streamed) THEN 'inserted' WHEN bool_or(streamed) THEN 'updated'
        ELSE 'untouched' END AS change_kind
FROM (
    SELECT *, false AS streamed FROM silver_taxi
    UNION ALL BY NAME
    SELECT $silver_columns, true AS streamed FROM bronze_taxi
)
GROUP BY vendor_id
