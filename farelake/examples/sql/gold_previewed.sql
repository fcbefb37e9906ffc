$gold_of_silver
ORDER BY vendor_id NULLS FIRST
LIMIT 100
