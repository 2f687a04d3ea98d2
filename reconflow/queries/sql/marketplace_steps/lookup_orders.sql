SELECT * FROM latest_store_orders
WHERE order_id IN (SELECT order_id FROM parse_order_responses JOIN registered_buyers USING (request_key))
