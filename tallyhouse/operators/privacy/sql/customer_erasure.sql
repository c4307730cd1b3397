SELECT customer_id, coalesce(privacy_request = 'erase', false) AS erased,
       if(erased, 'anonymized_' || customer_id || '@deleted.com', email) AS email,
       if(erased, 'Deleted', first_name) AS first_name, if(erased, 'User', last_name) AS last_name,
       if(erased, NULL, phone) AS phone, if(erased, NULL, date_of_birth) AS date_of_birth,
       if(erased, (SELECT count(contact_email) FROM shop_orders o WHERE o.customer_id = s.customer_id), 0)
           AS orders_cleared
FROM shoppers s
