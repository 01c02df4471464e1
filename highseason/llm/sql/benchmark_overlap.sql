WITH worded AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {{lowered_documents}}
), items AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width, words
    FROM (
        SELECT item_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM benchmark
    )
    WHERE len(words) > 0
), windows AS (
    SELECT item, array_to_string(words[start:start + width - 1], ' ') AS run
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS start FROM items)
), runs AS (
    SELECT doc_id, unnest([
        {start: start, width: width, run: array_to_string(words[start:start + width - 1], ' ')}
        FOR start IN generate_series(1, len(words) - width + 1)
    ], recursive := true)
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM worded)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
