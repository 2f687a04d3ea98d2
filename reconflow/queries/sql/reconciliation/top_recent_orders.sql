SELECT row_number() OVER (ORDER BY ordered_at DESC, order_id, store_order_name NULLS LAST,
                          product_sku NULLS LAST, kit_code NULLS LAST)::INT AS position, *
FROM portal_order_details ORDER BY 1 LIMIT 1000
