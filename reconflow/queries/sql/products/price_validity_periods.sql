WITH points AS (
    SELECT account_id, product_short_name, update_ts AS valid_from, max(price) AS price
    FROM timed_prices
    WHERE account_id IS NOT NULL AND product_short_name IS NOT NULL AND price IS NOT NULL
      AND update_ts IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM points
    QUALIFY price IS DISTINCT FROM
            lag(price) OVER (PARTITION BY account_id, product_short_name ORDER BY valid_from)
)
SELECT account_id, product_short_name, valid_from, lead(valid_from) OVER in_order AS valid_to, price,
       (row_number() OVER in_order)::INT AS period_number
FROM changes WINDOW in_order AS (PARTITION BY account_id, product_short_name ORDER BY valid_from)
