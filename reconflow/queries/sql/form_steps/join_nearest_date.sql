SELECT submission_id, email, submitted_at, ordered_at, order_id,
       abs(submitted_at::DATE - ordered_at::DATE)::INT AS days_apart
FROM clean_submissions LEFT JOIN portal_order_details USING (email)
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY days_apart, ordered_at, order_id) = 1
