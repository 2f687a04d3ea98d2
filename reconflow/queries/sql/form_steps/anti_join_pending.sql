SELECT submission_id, submitted_at, email, kit_code FROM pending_submissions
