SELECT submission_id, CASE WHEN days_apart <= 7 THEN order_number END AS order_number
FROM nearest_order_match
