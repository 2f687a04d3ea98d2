WITH totals AS (
    SELECT request_key, count(*) AS attempts, count(DISTINCT order_id) AS orders_created,
           last(status_code ORDER BY received_at, response_id) AS last_status_code
    FROM parse_order_responses WHERE request_key IS NOT NULL GROUP BY 1
)
SELECT request_key, attempts, orders_created, received_at AS confirmed_at, order_id, order_name,
       order_created_at, account_id, account_name, sku, price, last_status_code
FROM totals LEFT JOIN first_orders USING (request_key)
