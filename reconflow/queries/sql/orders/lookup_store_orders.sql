SELECT * FROM latest_store_orders
WHERE order_name IN (SELECT s.order_number FROM portal_order_sources s
                     JOIN portal_orders o ON o.id = s.order_id WHERE o.cancelled)
