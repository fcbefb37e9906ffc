SELECT vendorid, count(*) AS trips
FROM ($bronze_and_archive)
GROUP BY vendorid
