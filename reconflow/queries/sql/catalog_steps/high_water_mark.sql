SELECT env, product_short_name, max(update_ts) AS update_ts FROM timed_variants GROUP BY ALL
UNION ALL
SELECT NULL, product_short_name, max(update_ts) FROM latest_prices GROUP BY ALL
