WITH texts AS (
    SELECT content_id, unnest(['title', 'body', 'tags']) AS field,
           unnest([title, body, array_to_string(tags, ' ')]) AS text
    FROM content_pages WHERE status = 'published' AND deleted_at IS NULL
), worded AS (
    SELECT content_id, field, regexp_extract_all(replace(strip_accents(lower(text)), 'đ', 'd'), '[\pL\pN]+') AS held
    FROM texts WHERE len(held) > 0
), fields AS (
    SELECT *, count(*) OVER w AS documents, avg(len(held)) OVER w AS usual FROM worded WINDOW w AS (PARTITION BY field)
), postings AS (
    SELECT content_id, field, word, count(*) AS f, count(*) OVER (PARTITION BY field, word) AS n,
           if(field = 'title', 3, 1) * ln(1 + (documents - n + 0.5) / (n + 0.5)) * 2.2 * f
           / (f + 0.3 + 0.9 * size / usual) AS part
    FROM (SELECT * EXCLUDE (held), len(held) AS size, unnest(held) AS word FROM fields)
    GROUP BY content_id, field, word, documents, usual, size
), asked AS (
    SELECT DISTINCT phrase, len(list_distinct(words)) AS needed, unnest(words) AS word FROM {{search_phrases}}
), matches AS (
    SELECT phrase, content_id, sum(part) AS field_score FROM asked JOIN postings USING (word)
    GROUP BY phrase, needed, content_id, field HAVING count(*) = needed
)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY round(max(field_score), 6) DESC, content_id))::INT
           AS position,
       content_id, content_type, max(field_score) AS score
FROM matches JOIN content_pages USING (content_id) GROUP BY phrase, content_id, content_type QUALIFY position <= 10
