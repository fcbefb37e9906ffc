SELECT $bronze_columns
FROM trip_archive
