SELECT env, product_type, count(*) AS listings FROM store_listings
WHERE is_b2b AND product_type IS NOT NULL GROUP BY ALL HAVING count(*) > 1
