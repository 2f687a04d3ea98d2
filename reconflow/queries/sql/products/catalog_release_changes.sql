WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY env, product_short_name ORDER BY update_ts) AS number
    FROM timed_variants WHERE update_ts IS NOT NULL
), titled AS (
    SELECT * FROM numbered WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY env, product_short_name, number, title ORDER BY id DESC) = 1
), publishes AS (
    SELECT DISTINCT env, product_short_name, number, update_ts AS published_at FROM numbered
)
SELECT env, product_short_name, published_at, title,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
            WHEN earlier.price IS DISTINCT FROM later.price THEN 'repriced' END AS change,
       earlier.price AS old_price, later.price AS new_price
FROM titled later
FULL JOIN (SELECT * REPLACE (number + 1 AS number) FROM titled) earlier
     USING (env, product_short_name, number, title)
JOIN publishes USING (env, product_short_name, number)
WHERE change IS NOT NULL
