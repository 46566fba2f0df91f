-- Every place where the words of a base licence phrase stand in a row.
WITH parts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM parts
), grams AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text AS two, lead(word, 2) OVER text AS third
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, place,
           CASE WHEN two = 'cc by' THEN 'cc-by'
                WHEN two = 'general public' AND third = 'license' THEN 'gpl'
                WHEN two = 'all rights' AND third = 'reserved' THEN 'reserved' END AS label
    FROM grams
    WHERE label IS NOT NULL
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(label) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM parts LEFT JOIN found USING (doc_id)
GROUP BY doc_id
