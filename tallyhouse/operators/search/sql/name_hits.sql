SELECT phrase, product_id, len(list_distinct(words)) / len(list_distinct(held)) AS relevance
FROM (SELECT DISTINCT phrase, words FROM {{search_phrases}})
JOIN (SELECT *, unnest(list_distinct(held)) AS word FROM {{product_words}} WHERE field = 'name') ON word = words[1]
WHERE list_has_all(held, words)
