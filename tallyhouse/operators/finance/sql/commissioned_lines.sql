-- Order lines with their revenue, their category's commission rate and what is left for the seller.
SELECT l.*, (total_price - coalesce(discount_amount, 0))::DECIMAL(28, 2) AS revenue,
       coalesce(commission_rate, 0.05) AS rate, round(revenue * (0.98 - rate)) AS net
FROM order_lines l LEFT JOIN products USING (product_id) LEFT JOIN tree_nodes ON node_id = category_id
