SELECT $bronze_columns FROM bronze_taxi
UNION ALL
SELECT $bronze_columns FROM trip_archive
