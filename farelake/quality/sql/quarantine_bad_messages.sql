WITH checked AS (
    SELECT *, concat_ws(
        ',',
        if(tpeppickupdatetime IS NULL AND (doc ->> 'tpepPickupDateTime') IS NOT NULL,
            'tpepPickupDateTime', NULL),
        if(tpepdropoffdatetime IS NULL AND (doc ->> 'tpepDropoffDateTime') IS NOT NULL,
            'tpepDropoffDateTime', NULL),
        if(passengercount IS NULL AND (doc ->> 'passengerCount') IS NOT NULL,
            'passengerCount', NULL),
        if(tripdistance IS NULL AND (doc ->> 'tripDistance') IS NOT NULL, 'tripDistance', NULL),
        if(startlon IS NULL AND (doc ->> 'startLon') IS NOT NULL, 'startLon', NULL),
        if(startlat IS NULL AND (doc ->> 'startLat') IS NOT NULL, 'startLat', NULL),
        if(endlon IS NULL AND (doc ->> 'endLon') IS NOT NULL, 'endLon', NULL),
        if(endlat IS NULL AND (doc ->> 'endLat') IS NOT NULL, 'endLat', NULL),
        if(ratecodeid IS NULL AND (doc ->> 'rateCodeId') IS NOT NULL, 'rateCodeId', NULL),
        if(fareamount IS NULL AND (doc ->> 'fareAmount') IS NOT NULL, 'fareAmount', NULL),
        if(extra IS NULL AND (doc ->> 'extra') IS NOT NULL, 'extra', NULL),
        if(mtatax IS NULL AND (doc ->> 'mtaTax') IS NOT NULL, 'mtaTax', NULL),
        if(tipamount IS NULL AND (doc ->> 'tipAmount') IS NOT NULL, 'tipAmount', NULL),
        if(tollsamount IS NULL AND (doc ->> 'tollsAmount') IS NOT NULL, 'tollsAmount', NULL),
        if(totalamount IS NULL AND (doc ->> 'totalAmount') IS NOT NULL, 'totalAmount', NULL)
    ) AS refused
    FROM ($parsed_messages)
)
SELECT
    partition_id,
    sequence_number,
    CASE
        WHEN body IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN kind IS NULL THEN 'not_json'
        WHEN kind <> 'OBJECT' THEN 'not_object'
        WHEN refused <> '' THEN 'mistyped'
        WHEN vendorid IS NULL THEN 'no_vendor'
    END AS reason,
    nullif(refused, '') AS bad_fields,
    octet_length(body) AS body_bytes
FROM checked
WHERE reason IS NOT NULL
