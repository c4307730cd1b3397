WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS both_hold
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * both_hold >= 80 * (a.n_shingles + b.n_shingles - both_hold)
), reached(doc_id, reachable) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, reachable FROM reached JOIN links ON one = doc_id WHERE reachable < other
)
SELECT doc_id, n_shingles, min(reachable) AS component_id, doc_id = min(reachable) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
