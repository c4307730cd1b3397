-- Each distinct search with its words: lower case, without accents.
SELECT *, regexp_extract_all(replace(strip_accents(lower(search_text)), 'đ', 'd'), '[\pL\pN]+') AS words,
       array_to_string(words, ' ') AS phrase
FROM {{distinct_storefront}} WHERE event_type = 'search' AND len(words) > 0
