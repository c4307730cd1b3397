SELECT warehouse_id, product_id, demand,
       sum(quantity_available - quantity_reserved + quantity_on_order)::BIGINT AS stock_position,
       ceil(demand * 7 / 90)::BIGINT AS safety_stock,
       ceil(demand * (coalesce(max(lead_time_days), 14) + 7) / 90)::BIGINT AS reorder_level,
       if(stock_position > reorder_level, 0, greatest(reorder_level - stock_position,
          if(max(unit_cost) > 0, ceil(sqrt(demand * 800000000 / (100 * max(unit_cost)))), 1)))::BIGINT AS order_quantity
FROM inventory JOIN {{quarter_demand}} USING (warehouse_id, product_id) WHERE demand > 0
GROUP BY warehouse_id, product_id, demand
