SELECT response_id, id, product_id, title, sku, price FROM replied_variants
