WITH quoted AS (
    SELECT DISTINCT phrase, words FROM {{search_phrases}} WHERE trim(search_text, ' ') LIKE '"%"'
), places AS (
    SELECT product_id, field, unnest(held) AS word, generate_subscripts(held, 1) AS place
    FROM {{product_words}} WHERE field IN ('name', 'description')
), occurrences AS (
    SELECT phrase, product_id, field
    FROM (SELECT phrase, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS slot FROM quoted)
    JOIN places USING (word) GROUP BY phrase, n, product_id, field, place - slot HAVING count(*) = n
)
SELECT phrase, product_id, count(*) FILTER (field = 'name') AS name_hits,
       count(*) FILTER (field = 'description') AS description_hits
FROM occurrences GROUP BY ALL
