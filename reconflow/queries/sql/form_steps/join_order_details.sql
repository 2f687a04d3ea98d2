SELECT orders.id AS order_id, ordered_at, orders.order_number,
       sources.order_number AS store_order_name, cancelled, (users.email).$email AS email,
       lines.product AS product_sku, (kits.code).$key AS kit_code
FROM portal_orders orders
JOIN drop_test_users users ON users.id = orders.customer_id
LEFT JOIN portal_order_sources sources ON sources.order_id = orders.id
LEFT JOIN portal_line_items lines ON lines.order_id = orders.id
LEFT JOIN portal_fulfillments fulfillments ON fulfillments.line_item = lines.id
LEFT JOIN portal_kits kits ON kits.id = fulfillments.kit_id
