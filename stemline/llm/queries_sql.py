"""DuckDB SQL reference implementations of two queries, used to check their results in tests."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS class_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, n_words,
               concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own) AS shingle
        FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place FROM worded)
        WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    ) WHERE place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, class_id
FROM worded JOIN reached USING (doc_id) LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n, class_id
"""

BENCHMARK_OVERLAP = r"""
WITH worded AS (
    SELECT *, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL
          SELECT row_number() OVER (), CAST(item_id AS VARCHAR), true, text FROM benchmark)
), placed AS (
    SELECT id, item_id, is_item, n_words, place,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, item_id, is_item, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM worded)
), windows AS (
    SELECT * FROM placed WHERE is_item AND place <= greatest(n_words - 9, 1)
), runs AS (
    SELECT id AS doc_id, place, ahead[1:width] AS ahead
    FROM placed, (SELECT DISTINCT len(ahead) AS width FROM windows)
    WHERE NOT is_item AND len(ahead) >= width
), found AS (
    SELECT doc_id, item_id, windows.id AS item_row, runs.place, len(ahead) AS width,
           runs.place - windows.place AS shift
    FROM runs JOIN windows USING (ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM found)
    GROUP BY doc_id
), matches AS (
    SELECT doc_id, count(*) + max(width) - 1 AS n_words
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, item_row, shift ORDER BY place)
                    AS streak FROM found)
    GROUP BY doc_id, item_row, shift, streak
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.doc_id IS NOT NULL AS contaminated,
       (SELECT coalesce(max(n_words), 0) FROM matches WHERE matches.doc_id = id) AS longest_match
FROM worded LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
"""
