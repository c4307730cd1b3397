"""Declared schemas of the shop's tables. Monetary amounts are in VND unless a currency column specifies otherwise."""

SCHEMAS = {
    "storefront_events": """
        event_id long, event_type string, event_time timestamp, received_at timestamp, session_id string,
        customer_id long, product_id long, order_id long, cart_id string, quantity int, amount decimal(18,2),
        search_text string, result_count int, search_event_id long, experiment string, variant string,
        error_code string, latency_ms int, page_url string, traffic_source string, device_type string,
        user_agent string, ip_address string, latitude double, longitude double
    """,
    "service_events": """
        event_id long, topic string, entity_key string, status string, sequence_number long, event_time timestamp,
        received_at timestamp, trace_id string, order_id long, line_id long, customer_id long, product_id long,
        inventory_id long, seller_code string, quantity int, free_stock int, amount decimal(18,2), method string,
        provider string, reason string, due_at timestamp
    """,
    "landing_records": "record_id long, feed string, received_at timestamp, body string",
    "shop_orders": """
        order_id long, order_number string, customer_id long, contact_email string, channel string, status string,
        buyer_currency string, subtotal decimal(18,2), discount_amount decimal(18,2), shipping_amount decimal(18,2),
        tax_amount decimal(18,2), total_amount decimal(18,2), payment_method string, shipping_type string,
        coupon_codes array<string>,
        ship_to struct<country string, province string, district string, ward string, postcode string,
                       latitude double, longitude double>,
        packed_grams int, notes string, created_at timestamp, updated_at timestamp, shipped_at timestamp,
        delivered_at timestamp, completed_at timestamp
    """,
    "order_lines": """
        line_id long, order_id long, product_id long, sku string, seller_code string, warehouse_id long,
        quantity int, unit_price decimal(18,2), total_price decimal(18,2), discount_amount decimal(18,2),
        tax_amount decimal(18,2)
    """,
    "shoppers": """
        customer_id long, email string, phone string, first_name string, last_name string, date_of_birth date,
        status string, customer_group string, country string, segment string, email_opt_in boolean,
        sms_opt_in boolean, push_opt_in boolean, privacy_request string, legacy_key string, created_at timestamp,
        updated_at timestamp, deleted_at timestamp
    """,
    "products": """
        product_id long, sku string, name string, description string, category_id long, product_type string,
        brand string, seller_code string, status string, list_price decimal(18,2), cost_price decimal(18,2),
        weight_grams int, is_fragile boolean,
        attributes array<struct<code string, value_text string, value_number double, value_boolean boolean>>,
        variant_options array<struct<name string, choices array<string>>>,
        visibility struct<enforcement string, min_age int, allowed_groups array<string>,
                          blocked_countries array<string>>,
        created_at timestamp, updated_at timestamp, deleted_at timestamp
    """,
    "prices": """
        price_id long, product_id long, sku string, warehouse_id long, currency string, base_price decimal(18,2),
        sale_price decimal(18,2), effective_from timestamp, effective_to timestamp, is_active boolean
    """,
    "inventory": """
        inventory_id long, warehouse_id long, product_id long, bin_location string, quantity_available int,
        quantity_reserved int, quantity_on_order int, reorder_point int, max_stock_level int, lead_time_days int,
        unit_cost decimal(18,2), expiry_date date
    """,
    "reviews": """
        review_id long, product_id long, customer_id long, rating decimal(2,1), title string, content string,
        status string, is_verified_purchase boolean, ip_address string, spam_label boolean,
        votes array<struct<voter string, helpful boolean, voted_at timestamp>>, created_at timestamp
    """,
    "tree_nodes": """
        node_id long, parent_id long, kind string, name string, commission_rate decimal(5,4), latitude double,
        longitude double, cost_ratio double, orders_per_day int, units_per_hour int
    """,
    "commerce_rules": """
        rule_id long, rule_type string, code string, priority int, is_active boolean, effective_from timestamp,
        effective_to timestamp, country string, province string, postcode string, product_types array<string>,
        customer_group string, min_value long, max_value long, operation string, rule_value decimal(18,4),
        rule_text string, field_name string, campaign string, max_discount decimal(18,2), is_stackable boolean,
        stop_processing boolean, customer_limit int, total_limit int, budget decimal(18,2), transit_days int
    """,
    "embeddings": "vec_id long, embedding array<float>",
    "content_pages": """
        content_id long, content_type string, title string, body string, tags array<string>, status string,
        created_at timestamp, updated_at timestamp, deleted_at timestamp
    """,
    "referrals": "referral_id long, referrer_id long, referee_id long, created_at timestamp, expires_at timestamp",
    "banner_events": """
        event_id long, action string, event_time timestamp, received_at timestamp, banner_code string, placement string,
        variant string, session_id string, customer_id long, device_type string
    """,
}
