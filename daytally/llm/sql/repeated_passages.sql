WITH words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM $document_words),
windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 13 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
