SELECT * FROM parse_order_responses WHERE created AND request_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY received_at, response_id) = 1
