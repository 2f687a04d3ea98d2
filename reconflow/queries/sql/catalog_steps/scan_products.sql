SELECT env, response_id, place, product_id, title, product_type FROM listed_products
