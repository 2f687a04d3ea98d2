WITH found AS (
    SELECT *, 'kit' AS kind FROM match_by_kit UNION ALL SELECT *, 'email' FROM match_by_email
)
SELECT email, order_id, order_number, ordered_at,
       (SELECT min(store_order_name) FROM portal_order_details d
        WHERE d.order_id = found.order_id) AS store_order_name,
       bool_or(kind = 'kit') AS by_kit, bool_or(kind = 'email') AS by_email
FROM found GROUP BY email, order_id, order_number, ordered_at
