-- The messages whose pickup lies in the years 1 to 9999, and their totals where they are finite.
SELECT *, tpeppickupdatetime AS pickup, if(isfinite(totalamount), totalamount, NULL) AS total
FROM ($parsed_messages)
WHERE tpeppickupdatetime BETWEEN -62135596800000 AND 253402300799999
