SELECT * FROM products WHERE status = 'active' AND deleted_at IS NULL
