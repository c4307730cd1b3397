WITH fields AS (
    SELECT *, count(*) OVER w AS documents, avg(len(held)) OVER w AS usual
    FROM {{product_words}} WINDOW w AS (PARTITION BY field)
), postings AS (
    SELECT product_id, field, word, count(*) AS f, count(*) OVER (PARTITION BY field, word) AS n,
           if(field = 'name', 3, 1) * ln(1 + (documents - n + 0.5) / (n + 0.5)) * 2.2 * f
           / (f + 0.3 + 0.9 * size / usual) AS part
    FROM (SELECT * EXCLUDE (held), len(held) AS size, unnest(held) AS word FROM fields)
    GROUP BY product_id, field, word, documents, usual, size
), asked AS (
    SELECT DISTINCT phrase, len(list_distinct(words)) AS needed, unnest(words) AS word FROM {{search_phrases}}
), matches AS (
    SELECT phrase, product_id, sum(part) AS field_score FROM asked JOIN postings USING (word)
    GROUP BY phrase, needed, product_id, field HAVING count(*) = needed
)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY round(max(field_score), 6) DESC, product_id))::INT
           AS position,
       product_id, max(field_score) AS score
FROM matches GROUP BY phrase, product_id QUALIFY position <= 20
