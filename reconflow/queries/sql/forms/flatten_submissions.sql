SELECT * EXCLUDE (status, fetched_at) FROM typed_submissions
WHERE form_id IN ('700100', '700200') AND status IN ('ACTIVE', 'ARCHIVED', 'CUSTOM')
