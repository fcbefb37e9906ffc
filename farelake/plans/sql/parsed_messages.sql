-- Every message with its 21 trip fields. `->` keeps quotes, so no text passes for a number.
SELECT
    * EXCLUDE (whole_number, named_number),
    doc ->> 'vendorID' AS vendorid,
    try_cast(regexp_extract(doc -> 'tpepPickupDateTime', whole_number) AS BIGINT)
        AS tpeppickupdatetime,
    try_cast(regexp_extract(doc -> 'tpepDropoffDateTime', whole_number) AS BIGINT)
        AS tpepdropoffdatetime,
    try_cast(regexp_extract(doc -> 'passengerCount', whole_number) AS INT) AS passengercount,
    try_cast(regexp_replace(doc -> 'tripDistance', named_number, '\1') AS DOUBLE) AS tripdistance,
    doc ->> 'puLocationId' AS pulocationid,
    doc ->> 'doLocationId' AS dolocationid,
    try_cast(regexp_replace(doc -> 'startLon', named_number, '\1') AS DOUBLE) AS startlon,
    try_cast(regexp_replace(doc -> 'startLat', named_number, '\1') AS DOUBLE) AS startlat,
    try_cast(regexp_replace(doc -> 'endLon', named_number, '\1') AS DOUBLE) AS endlon,
    try_cast(regexp_replace(doc -> 'endLat', named_number, '\1') AS DOUBLE) AS endlat,
    try_cast(regexp_extract(doc -> 'rateCodeId', whole_number) AS INT) AS ratecodeid,
    doc ->> 'storeAndFwdFlag' AS storeandfwdflag,
    doc ->> 'paymentType' AS paymenttype,
    try_cast(regexp_replace(doc -> 'fareAmount', named_number, '\1') AS DOUBLE) AS fareamount,
    try_cast(regexp_replace(doc -> 'extra', named_number, '\1') AS DOUBLE) AS extra,
    try_cast(regexp_replace(doc -> 'mtaTax', named_number, '\1') AS DOUBLE) AS mtatax,
    doc ->> 'improvementSurcharge' AS improvementsurcharge,
    try_cast(regexp_replace(doc -> 'tipAmount', named_number, '\1') AS DOUBLE) AS tipamount,
    try_cast(regexp_replace(doc -> 'tollsAmount', named_number, '\1') AS DOUBLE) AS tollsamount,
    try_cast(regexp_replace(doc -> 'totalAmount', named_number, '\1') AS DOUBLE) AS totalamount
FROM (
    SELECT
        *,
        decode(body, 'replace') AS text,
        CASE WHEN json_valid(text) THEN json_type(text) END AS kind,
        CASE WHEN kind = 'OBJECT' THEN text END AS doc,
        '^-?[0-9]+$' AS whole_number,
        '^"(NaN|-?Infinity)"$' AS named_number
    FROM trip_messages
)
