SELECT DISTINCT email, order_id, order_number, ordered_at
FROM portal_order_details
WHERE order_number IS NOT NULL AND store_order_name IS NOT NULL
  AND email IN (SELECT email FROM clean_submissions)
