SELECT account_id, product_short_name, account_name, price, update_ts
FROM timed_prices WHERE account_id IS NOT NULL AND product_short_name IS NOT NULL
