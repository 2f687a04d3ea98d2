SELECT user_number, variant_id, coalesce(order_name, '') AS order_name,
       coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
       coalesce(email, '') AS email, coalesce(order_created_at, '') AS order_created_at
FROM registered_buyers CROSS JOIN marketplace_variant LEFT JOIN request_outcomes USING (request_key)
