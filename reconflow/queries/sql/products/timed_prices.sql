SELECT * REPLACE ((update_ts).$time AS update_ts) FROM price_history
