WITH weighted AS (
    SELECT suggestion, count(*) AS weight, unnest(generate_series(2, least(length(suggestion), 10))) AS size
    FROM (SELECT array_to_string(held, ' ') AS suggestion FROM {{product_words}} WHERE field <> 'description'
          UNION ALL SELECT phrase FROM {{search_phrases}} WHERE result_count > 0)
    GROUP BY suggestion
)
SELECT suggestion[:size] AS prefix,
       (row_number() OVER (PARTITION BY prefix ORDER BY weight DESC, suggestion))::INT AS position, suggestion, weight
FROM weighted QUALIFY position <= 10
