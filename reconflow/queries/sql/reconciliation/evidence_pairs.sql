SELECT submission_id, email, submitted_at, order_id, order_number, ordered_at,
       abs(submitted_at::DATE - ordered_at::DATE)::INT AS days_apart
FROM clean_submissions LEFT JOIN match_evidence USING (email)
