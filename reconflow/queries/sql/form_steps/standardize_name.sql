SELECT submission_id, first_name[1] || lower(first_name[2:]) AS first_name,
       last_name[1] || lower(last_name[2:]) AS last_name
FROM clean_submissions
