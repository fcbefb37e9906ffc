SELECT vendor_id, round(sum(fair_amount), 2) AS fares
FROM silver_taxi
GROUP BY vendor_id
