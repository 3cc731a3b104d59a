WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id, false, text FROM benchmark
),
worded AS (
    SELECT
        *,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
lengths AS (SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE NOT is_document AND words <> []),
stretches AS (
    SELECT
        doc_id,
        item_id,
        is_document,
        n,
        unnest(range(1, len(words) - n + 2)) AS start,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS stretch
    FROM worded
    JOIN lengths ON is_document OR n = least(len(words), 13)
),
hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
    FROM stretches d
    JOIN stretches i USING (stretch)
    WHERE d.is_document AND NOT i.is_document
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded
LEFT JOIN hits USING (doc_id)
WHERE is_document
GROUP BY doc_id, n_words
