WITH RECURSIVE busy AS (
    SELECT floor(startlon * 1024)::INT AS x, floor(startlat * 1024)::INT AS y, count(*) AS pickups
    FROM trip_archive
    WHERE startlon BETWEEN -41.12 AND -40.88 AND startlat BETWEEN 36.0 AND 36.2
    GROUP BY x, y
    QUALIFY pickups >= 2 * avg(pickups) OVER ()
),
touching AS MATERIALIZED (
    SELECT [a.x, a.y] AS cell, [b.x, b.y] AS neighbour
    FROM busy AS a JOIN busy AS b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
),
reaches(origin, cell) AS (
    SELECT [x, y], [x, y] FROM busy
    UNION
    SELECT origin, neighbour FROM reaches JOIN touching USING (cell) WHERE origin < neighbour
)
SELECT
    x AS cell_x,
    y AS cell_y,
    pickups,
    region[1] AS region_x,
    region[2] AS region_y,
    count(*) OVER (PARTITION BY region) AS region_cells,
    (sum(pickups) OVER (PARTITION BY region))::BIGINT AS region_pickups
FROM busy JOIN (SELECT cell, min(origin) AS region FROM reaches GROUP BY cell) ON cell = [x, y]
