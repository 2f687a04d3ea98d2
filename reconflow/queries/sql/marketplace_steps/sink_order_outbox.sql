SELECT request_key, 1 AS attempts, order_id IS NOT NULL AS created, order_id
FROM attach_outcomes WHERE EXISTS (SELECT 1 FROM marketplace_variant)
