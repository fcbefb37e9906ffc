SELECT
    to_timestamp((floor(pickup / 900000) - quarters_back) * 900) AS window_start,
    pulocationid AS zone_id,
    count(*) AS pickups,
    sum(passengercount)::BIGINT AS passengers
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM ($timed_messages))
WHERE pulocationid IS NOT NULL
GROUP BY window_start, zone_id
