WITH billed AS (
    SELECT *, strftime(received_at, '%Y-%m') AS order_month
    FROM first_orders WHERE account_id IS NOT NULL AND sku IS NOT NULL
)
SELECT CASE grouping(b.account_id, b.order_month, b.sku)
            WHEN 0 THEN 'sku' WHEN 1 THEN 'month' WHEN 3 THEN 'account' ELSE 'total' END AS level,
       coalesce(b.account_id, 'all') AS account_id, coalesce(b.order_month, 'all') AS order_month,
       coalesce(b.sku, 'all') AS sku, count(*) AS order_count,
       sum(coalesce(price, 0))::DECIMAL(22, 2) AS amount, count(DISTINCT email) AS emails
FROM billed b GROUP BY ROLLUP (b.account_id, b.order_month, b.sku) HAVING count(*) > 0
