SELECT id, form_id, status, fetched_at FROM newest_copies
WHERE status IN ('ACTIVE', 'ARCHIVED', 'CUSTOM')
