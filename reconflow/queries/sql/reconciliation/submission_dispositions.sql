SELECT c.id AS submission_id, c.form_id,
       CASE WHEN c.form_id NOT IN ('700100', '700200') THEN 'other_form'
            WHEN n.submission_id IS NULL THEN 'inactive'
            WHEN 'TEST' IN (n.first_name, n.last_name, n.account_name) THEN 'test'
            WHEN n.email IS NULL THEN 'no_email'
            WHEN n.submitted_at IS NULL THEN 'bad_time'
            WHEN n.email IN (SELECT email FROM match_evidence) THEN 'synced'
            WHEN n.submitted_at <= TIMESTAMP '2023-05-31 16:30:00' THEN 'too_old'
            WHEN m.variant_id IS NULL THEN 'no_variant'
            ELSE 'requested' END AS disposition
FROM newest_copies c
LEFT JOIN normalized_submissions n ON n.submission_id = c.id
LEFT JOIN fuzzy_variant_match m ON m.submission_id = c.id
