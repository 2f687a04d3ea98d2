SELECT account_id, product_short_name, account_name, price, '2023-06-30 16:00:00' AS update_ts,
       'prd' AS env
FROM publishable_prices
