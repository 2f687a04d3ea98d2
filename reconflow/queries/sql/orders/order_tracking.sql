WITH followed AS (
    SELECT request_key, coalesce(attempts, 0) AS attempts, confirmed_at, order_name,
           min(ordered_at) AS arrived_at, count(o.id) AS orders,
           count(o.id) FILTER (cancelled IS NOT TRUE) AS live_orders,
           count(DISTINCT k.kit_code) FILTER (cancelled IS NOT TRUE) AS kits
    FROM request_contacts LEFT JOIN request_outcomes USING (request_key)
    LEFT JOIN portal_order_sources s ON s.order_number = order_name
    LEFT JOIN portal_orders o ON o.id = s.order_id
    LEFT JOIN fulfilled_kits k ON k.order_id = o.id
    GROUP BY ALL
)
SELECT request_key,
       CASE WHEN attempts = 0 THEN 'no_reply' WHEN confirmed_at IS NULL THEN 'unconfirmed'
            WHEN orders = 0 THEN 'in_store' WHEN live_orders = 0 THEN 'cancelled'
            WHEN kits = 0 THEN 'in_portal' ELSE 'fulfilled' END AS stage,
       attempts, confirmed_at, order_name, arrived_at, kits
FROM followed
