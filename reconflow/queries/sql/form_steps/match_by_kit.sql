SELECT DISTINCT s.email, order_id, order_number, ordered_at
FROM clean_submissions s JOIN portal_order_details USING (kit_code)
WHERE order_number IS NOT NULL
