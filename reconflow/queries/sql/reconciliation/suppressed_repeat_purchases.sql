SELECT submission_id, m.email, product_short_name, order_id, days_apart,
       EXISTS (SELECT 1 FROM portal_order_details d
               WHERE d.kit_code = s.kit_code AND d.order_number IS NOT NULL) AS own_kit_ordered,
       o.cancelled AS order_cancelled
FROM nearest_order_match m JOIN clean_submissions s USING (submission_id)
JOIN portal_orders o ON o.id = m.order_id
WHERE m.submitted_at > TIMESTAMP '2023-05-31 16:30:00' AND days_apart > 7
