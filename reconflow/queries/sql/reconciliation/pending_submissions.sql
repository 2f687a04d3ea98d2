SELECT submission_id, submitted_at, email, first_name, last_name, account_name, kit_code,
       product_short_name
FROM clean_submissions ANTI JOIN match_evidence USING (email)
WHERE submitted_at > TIMESTAMP '2023-05-31 16:30:00'
