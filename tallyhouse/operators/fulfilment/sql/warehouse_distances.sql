SELECT order_id, node_id AS warehouse_id, cost_ratio,
       2 * 6371 * asin(sqrt(sin(radians(latitude - ship_to.latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(ship_to.latitude))
               * sin(radians(longitude - ship_to.longitude) / 2) ** 2))
           AS km
FROM shop_orders JOIN tree_nodes ON kind = 'warehouse' WHERE km IS NOT NULL
