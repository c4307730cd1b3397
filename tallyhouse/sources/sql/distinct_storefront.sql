SELECT DISTINCT * FROM storefront_events
