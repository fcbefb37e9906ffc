SELECT trip_id, pickup_datetime, dropoff_datetime
FROM (SELECT trip_id, $silver_columns FROM trip_archive)
