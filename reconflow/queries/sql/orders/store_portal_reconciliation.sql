WITH in_store AS (
    SELECT order_name AS store_order_name, count(DISTINCT order_id) AS n, min(received_at) AS confirmed_at
    FROM parse_order_responses WHERE created AND order_name IS NOT NULL GROUP BY 1
), in_portal AS (
    SELECT s.order_number AS store_order_name, count(DISTINCT o.id) AS n, min(ordered_at) AS arrived_at
    FROM portal_order_sources s JOIN portal_orders o ON o.id = s.order_id
    WHERE s.order_number IS NOT NULL GROUP BY 1
)
SELECT store_order_name,
       CASE WHEN s.n IS NULL THEN 'portal_only' WHEN p.n IS NULL THEN 'store_only' ELSE 'both' END AS state,
       coalesce(s.n, 0) AS store_orders, coalesce(p.n, 0) AS portal_order_count, confirmed_at, arrived_at,
       date_diff('second', confirmed_at, arrived_at) AS lag_seconds
FROM in_store s FULL JOIN in_portal p USING (store_order_name)
