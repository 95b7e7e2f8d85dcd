-- Per document: its words, and the places where the words of a base phrase stand in a row.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(phrase, label) AS (
    VALUES (['cc', 'by'], 'cc-by'),
           (['general', 'public', 'license'], 'gpl'),
           (['all', 'rights', 'reserved'], 'reserved')
), places AS (
    SELECT doc_id, label, unnest([w FOR w IN range(len(words)) IF words[w + 1:w + len(phrase)] = phrase]) AS word
    FROM split, phrases
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base,
       min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
