SELECT vendor_id, $gold_measures, count(in_bronze) AS bronze_rows, count(*) AS silver_rows
FROM (
    SELECT * FROM silver_taxi
    UNION ALL BY NAME
    SELECT $silver_columns, true AS in_bronze FROM bronze_taxi
    UNION ALL BY NAME
    SELECT $silver_columns, true AS in_bronze FROM ($parsed_messages)
)
GROUP BY vendor_id
