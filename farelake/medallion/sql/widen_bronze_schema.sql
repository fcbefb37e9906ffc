SELECT
    vendorid,
    tpeppickupdatetime,
    tpepdropoffdatetime,
    passengercount,
    tripdistance,
    if(wide, pulocationid, NULL) AS pulocationid,
    if(wide, dolocationid, NULL) AS dolocationid,
    if(wide, startlon, NULL) AS startlon,
    if(wide, startlat, NULL) AS startlat,
    if(wide, endlon, NULL) AS endlon,
    if(wide, endlat, NULL) AS endlat,
    if(wide, ratecodeid, NULL) AS ratecodeid,
    if(wide, storeandfwdflag, NULL) AS storeandfwdflag,
    if(wide, paymenttype, NULL) AS paymenttype,
    fareamount,
    if(wide, extra, NULL) AS extra,
    if(wide, mtatax, NULL) AS mtatax,
    if(wide, improvementsurcharge, NULL) AS improvementsurcharge,
    if(wide, tipamount, NULL) AS tipamount,
    if(wide, tollsamount, NULL) AS tollsamount,
    totalamount
FROM (
    SELECT *, enqueued_time >= TIMESTAMPTZ '2024-04-04 00:00:00+00' AS wide
    FROM ($parsed_messages)
)
