SELECT env, product_short_name, product_id, title
FROM store_listings JOIN product_list ON product_short_name = product_type WHERE is_b2b
