SELECT order_id, order_name, order_created_at, financial_status, email, account_id, sku, price
FROM parse_order_responses WHERE created
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, response_id DESC) = 1
