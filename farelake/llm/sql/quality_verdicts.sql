-- The counts and the base rule. The tokenisers' measures are beyond SQL.
WITH texts AS (
    SELECT
        doc_id,
        row_number() OVER () AS row,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along
        || ' ' || lead(word, 3) OVER along || ' ' || lead(word, 4) OVER along AS five
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, count(DISTINCT covered) AS words
    FROM (
        SELECT row, unnest(range(place, place + 5)) AS covered
        FROM (FROM windows QUALIFY count(five) OVER (PARTITION BY row, five) > 1)
    )
    GROUP BY row
)
SELECT
    doc_id,
    len(texts.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (row)
