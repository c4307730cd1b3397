SELECT order_id, count(s.customer_id) AS matches,
       first(s.customer_id ORDER BY s.created_at, s.customer_id) AS customer_id
FROM shop_orders o LEFT JOIN (SELECT * FROM shoppers WHERE deleted_at IS NULL) s
  ON lower(trim(email, ' ')) = nullif(lower(trim(contact_email, ' ')), '')
WHERE o.customer_id IS NULL GROUP BY order_id
