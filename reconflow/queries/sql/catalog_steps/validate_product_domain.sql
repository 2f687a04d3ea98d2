SELECT * FROM price_history ANTI JOIN product_list USING (product_short_name)
