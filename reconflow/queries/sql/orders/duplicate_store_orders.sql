WITH orders AS (
    SELECT * FROM parse_order_responses WHERE created
    QUALIFY row_number() OVER (PARTITION BY request_key, order_id ORDER BY received_at, response_id) = 1
)
SELECT request_key, o.order_id, o.order_name, o.price, original.order_id AS original_order_id,
       (o.received_at::DATE - original.received_at::DATE)::INT AS days_after,
       EXISTS (SELECT 1 FROM portal_order_sources WHERE order_number = o.order_name) AS in_portal
FROM orders o JOIN first_orders original USING (request_key) WHERE o.order_id != original.order_id
