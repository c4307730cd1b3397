WITH pages AS (
    SELECT * FROM {{name_hits}} QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY relevance DESC,
           product_id) <= 20
), tastes AS (
    SELECT customer_id, product_type, count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share
    FROM order_lines JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id) GROUP BY 1, 2
), visible AS (
    SELECT customer_id, phrase, product_id, relevance + coalesce(share, 0) AS score
    FROM (SELECT DISTINCT customer_id, phrase FROM {{search_phrases}}) JOIN shoppers USING (customer_id)
    JOIN pages USING (phrase) JOIN products USING (product_id) LEFT JOIN tastes USING (customer_id, product_type)
    WHERE visibility.enforcement IS DISTINCT FROM 'hard'
       OR (visibility.min_age IS NULL OR date_of_birth + to_years(visibility.min_age) <= DATE '2025-07-01')
      AND (coalesce(len(visibility.allowed_groups), 0) = 0 OR list_contains(visibility.allowed_groups, customer_group))
      AND (coalesce(len(visibility.blocked_countries), 0) = 0
          OR NOT list_contains(visibility.blocked_countries, country))
)
SELECT customer_id, phrase,
       (row_number() OVER (PARTITION BY customer_id, phrase ORDER BY round(score, 6) DESC, product_id))::INT
           AS position,
       product_id, score
FROM visible
