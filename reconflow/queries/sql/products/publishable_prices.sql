SELECT * FROM latest_prices JOIN product_list USING (product_short_name)
WHERE account_name IS NOT NULL AND price IS NOT NULL
