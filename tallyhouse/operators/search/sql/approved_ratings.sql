SELECT product_id, count(*) AS review_count, sum(rating)::DOUBLE / count(*) AS rating
FROM reviews WHERE status = 'approved' GROUP BY product_id
