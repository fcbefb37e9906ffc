SELECT publisher, sum(passengercount)::BIGINT AS passengers
FROM trip_archive
GROUP BY publisher
