SELECT account_id, product_short_name, update_ts, (update_ts).$time AS read_as FROM price_history
