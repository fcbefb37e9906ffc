WITH declared(name) AS (
    SELECT unnest([
        'vendorID', 'tpepPickupDateTime', 'tpepDropoffDateTime', 'passengerCount', 'tripDistance',
        'puLocationId', 'doLocationId', 'startLon', 'startLat', 'endLon', 'endLat', 'rateCodeId',
        'storeAndFwdFlag', 'paymentType', 'fareAmount', 'extra', 'mtaTax', 'improvementSurcharge',
        'tipAmount', 'tollsAmount', 'totalAmount'
    ])
),
members AS (
    SELECT unnest(json_keys(doc)) AS json_key, unnest(json_type(doc, '$.*')) AS kind, enqueued_time
    FROM ($parsed_messages)
)
SELECT
    json_key,
    CASE kind
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
        WHEN 'VARCHAR' THEN 'string' ELSE lower(kind)
    END AS json_type,
    CASE
        WHEN json_key IN (SELECT name FROM declared) THEN 'declared'
        WHEN strlen(json_key) = length(json_key)
            AND lower(json_key) IN (SELECT lower(name) FROM declared) THEN 'wrong_case'
        ELSE 'unknown'
    END AS status,
    count(*) AS messages,
    min(enqueued_time) AS first_seen,
    max(enqueued_time) AS last_seen
FROM members
GROUP BY 1, 2, 3
