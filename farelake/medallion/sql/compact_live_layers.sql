SELECT vendor_id, $gold_measures, count(*) AS bronze_rows, count(*) AS silver_rows
FROM ($silver_messages)
GROUP BY vendor_id
