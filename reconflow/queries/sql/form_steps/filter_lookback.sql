SELECT 'submission' AS kind, submission_id AS id, submitted_at AS happened_at
FROM clean_submissions WHERE submitted_at > TIMESTAMP '2023-05-31 16:30:00'
UNION ALL
SELECT 'order', id::VARCHAR, ordered_at FROM portal_orders WHERE ordered_at >= TIMESTAMP '2023-05-01'
