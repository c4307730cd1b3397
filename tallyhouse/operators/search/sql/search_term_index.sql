WITH texts AS (
    SELECT product_id, unnest(['name', 'description']) AS field, unnest([name, description]) AS text
    FROM {{live_products}}
), words AS (
    SELECT *, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\pL\pN]+')) AS word FROM texts
), places AS (
    SELECT *, unnest(generate_series(1, length(word))) AS i FROM words WHERE field = 'name'
), terms(field, term, product_id) AS (
    SELECT field, CASE WHEN folded IN ('notebook', 'computer') THEN 'laptop'
                       WHEN folded IN ('mobile', 'smartphone') THEN 'phone' ELSE folded END, product_id
    FROM (SELECT *, replace(strip_accents(word), 'đ', 'd') AS folded FROM words)
    WHERE folded NOT IN ('a', 'and', 'for', 'of', 'the', 'with')
    UNION ALL SELECT 'name_ngram', word[i - 2:i], product_id FROM places WHERE i >= 3
    UNION ALL SELECT 'name_ngram', word[i - 3:i], product_id FROM places WHERE i >= 4
    UNION ALL SELECT 'name_prefix', word[:i], product_id FROM places WHERE i BETWEEN 2 AND 10
)
SELECT *, count(*) AS frequency FROM terms GROUP BY ALL
