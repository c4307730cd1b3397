SELECT product_id, count(*) AS review_count, avg(rating) AS avg_rating,
       count(*) FILTER (is_verified_purchase) AS verified_count,
       [count(*) FILTER (rating < 2), count(*) FILTER (floor(rating) = 2), count(*) FILTER (floor(rating) = 3),
        count(*) FILTER (floor(rating) = 4), count(*) FILTER (rating >= 5)] AS stars
FROM reviews WHERE status = 'approved' GROUP BY product_id
