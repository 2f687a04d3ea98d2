WITH doubted AS (
    SELECT request_key, min(received_at) AS doubted_at FROM parse_order_responses
    WHERE status_code IN (200, 201) AND request_key IS NOT NULL
    GROUP BY 1 HAVING NOT bool_or(created)
), unexplained AS (
    SELECT o.id, ordered_at, (u.email).$email AS email, min(s.order_number) AS store_order_name
    FROM portal_orders o
    JOIN portal_order_sources s ON s.order_id = o.id AND s.order_number IS NOT NULL
    LEFT JOIN portal_users u ON u.id = o.customer_id
    LEFT JOIN parse_order_responses r ON r.created AND r.order_name = s.order_number
    GROUP BY ALL HAVING count(r.response_id) = 0
), pairs AS (
    SELECT request_key, o.id, store_order_name,
           CASE WHEN bool_or(k.kit_code = c.kit_code) THEN 'kit'
                WHEN bool_or(o.email = c.email) THEN 'email' END AS evidence
    FROM doubted JOIN request_contacts c USING (request_key)
    JOIN unexplained o ON ordered_at BETWEEN doubted_at AND doubted_at + INTERVAL 168 HOURS
    LEFT JOIN fulfilled_kits k ON k.order_id = o.id
    GROUP BY ALL
), strongest AS (
    SELECT * FROM pairs QUALIFY evidence = max(evidence) OVER (PARTITION BY request_key)
), found AS (
    SELECT request_key, evidence, count(*) AS candidates, sum(claims) = 1 AS settled,
           min(id) AS id, min(store_order_name) AS name
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS claims FROM strongest) GROUP BY ALL
)
SELECT request_key, doubted_at,
       CASE WHEN settled THEN 'settled' WHEN NOT settled THEN 'ambiguous' ELSE 'not_found' END AS state,
       evidence, coalesce(candidates, 0) AS candidates,
       CASE WHEN settled THEN id END AS portal_order_id,
       CASE WHEN settled THEN name END AS store_order_name
FROM doubted LEFT JOIN found USING (request_key)
