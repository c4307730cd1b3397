SELECT * FROM shop_orders WHERE lower(status) <> 'cancelled'
