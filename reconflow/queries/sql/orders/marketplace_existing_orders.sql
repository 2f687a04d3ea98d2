WITH buyers AS (SELECT user_number, request_key, (email).$email AS email FROM registered_buyers),
counted AS (
    SELECT user_number, email,
           (SELECT count(DISTINCT order_id) FROM parse_order_responses r
            WHERE r.request_key = b.request_key) AS own_orders,
           (SELECT count(DISTINCT order_id) FROM parse_order_responses r
            WHERE r.email = b.email AND r.request_key IS DISTINCT FROM b.request_key) AS other_store_orders,
           (SELECT count(DISTINCT order_id) FROM portal_order_details d
            WHERE d.email = b.email) AS recent_portal_orders
    FROM buyers b
)
SELECT * FROM counted WHERE own_orders + other_store_orders + recent_portal_orders > 0
