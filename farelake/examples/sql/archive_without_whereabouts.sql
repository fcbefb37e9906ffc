SELECT * EXCLUDE (publisher, startlon, startlat, endlon, endlat)
FROM trip_archive
