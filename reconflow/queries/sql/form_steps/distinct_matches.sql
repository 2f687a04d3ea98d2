SELECT email FROM match_by_kit
UNION
SELECT email FROM portal_order_details
WHERE email IS NOT NULL AND order_number IS NOT NULL AND store_order_name IS NOT NULL
