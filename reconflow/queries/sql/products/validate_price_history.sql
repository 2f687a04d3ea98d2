WITH distinct_rows AS (SELECT *, count(*) AS copies FROM price_history GROUP BY ALL),
checked AS (
    SELECT * EXCLUDE (copies), unnest([
        CASE WHEN coalesce(product_short_name, '') NOT IN (SELECT product_short_name FROM product_list)
             THEN 'unknown_product' END,
        CASE WHEN (account_id).$key IS NULL OR (account_name).$key IS NULL THEN 'no_account' END,
        CASE WHEN contains(concat(account_id, account_name), '|') THEN 'pipe_in_account' END,
        CASE WHEN coalesce(price, 0) <= 0 THEN 'bad_price' END,
        CASE WHEN (update_ts).$time IS NULL THEN 'bad_time' END,
        CASE WHEN EXISTS (
            SELECT 1 FROM timed_prices other
            WHERE other.account_id = r.account_id AND other.product_short_name = r.product_short_name
              AND other.update_ts = (r.update_ts).$time AND other.price != r.price
        ) THEN 'conflicting_price' END
    ]) AS violation, copies
    FROM distinct_rows r
)
SELECT * FROM checked WHERE violation IS NOT NULL
