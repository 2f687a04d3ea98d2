SELECT env, product_short_name, 1 AS step, 'create' AS operation, NULL::BIGINT AS target_product_id,
       priced_accounts AS variant_count
FROM plan_catalog_changes WHERE action IN ('create', 'replace')
UNION ALL
SELECT env, product_short_name, 2, 'delete', old_product_id, NULL
FROM plan_catalog_changes WHERE action = 'replace'
