WITH active AS (
    SELECT id AS submission_id, (created_at).$time AS submitted_at, answers
    FROM newest_copies WHERE form_id = '700100' AND status = 'ACTIVE'
)
SELECT row_number() OVER (ORDER BY submitted_at DESC, submission_id) AS position, *
FROM active WHERE submitted_at IS NOT NULL
ORDER BY 1 LIMIT 100 OFFSET 40
