SELECT vendorid, ratecodeid, count(*) AS trips, sum(passengercount)::BIGINT AS passengers
FROM trip_archive
GROUP BY vendorid, ratecodeid
