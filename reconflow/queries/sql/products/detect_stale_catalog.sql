WITH marks AS (
    SELECT env, scope,
           (SELECT max(update_ts) FROM latest_prices p
            WHERE scope IN ('all', p.product_short_name)) AS price_mark,
           (SELECT max(update_ts) FROM timed_variants v
            WHERE v.env = store_list.env AND scope IN ('all', v.product_short_name)) AS variant_mark
    FROM store_list, (SELECT product_short_name AS scope FROM product_list UNION SELECT 'all')
)
SELECT *, variant_mark IS NULL OR (price_mark > variant_mark) IS TRUE AS stale FROM marks
