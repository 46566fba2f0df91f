-- The words of each document that lie in a window of ten words of a benchmark item.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS entry,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, entry, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), runs AS (
    SELECT *, list(word) OVER (
                  PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT * FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), hits AS (
    SELECT doc.entry, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM runs AS doc JOIN windows AS item ON doc.word = item.word
    WHERE NOT doc.is_item AND doc.run[:len(item.run)] = item.run
)
SELECT any_value(id) AS doc_id,
       any_value(n_words) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT entry, id, len(words) AS n_words FROM worded WHERE NOT is_item)
LEFT JOIN hits USING (entry)
GROUP BY entry
