SELECT request_key, user_number, first_name, last_name, email, order_id, order_name, order_created_at
FROM registered_buyers LEFT JOIN request_outcomes USING (request_key)
