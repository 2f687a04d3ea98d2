SELECT env, product_id, title, product_type,
       list_sort(list_distinct([(tag).$strip.nullif('') FOR tag IN raw_tags])) AS tags,
       list_contains(tags, 'b2b') AS is_b2b
FROM listed_products
QUALIFY row_number() OVER (PARTITION BY env, product_id
                           ORDER BY received_at DESC, response_id DESC, place) = 1
