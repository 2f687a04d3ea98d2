SELECT account_id, product_short_name, account_name, price, update_ts
FROM timed_prices WHERE account_id IS NOT NULL AND product_short_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, product_short_name
    ORDER BY update_ts DESC NULLS LAST, price DESC NULLS LAST, account_name NULLS LAST) = 1
