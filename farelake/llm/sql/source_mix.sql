-- Sizes and targets. Sources reach their limits in the order of size per weight.
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        [1, 5, 2][row_number() OVER (ORDER BY source NULLS LAST) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
), levels AS (
    SELECT
        (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT
    doc_id,
    size,
    source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
