SELECT submission_id, account_name || '|' || product_short_name AS typed_key FROM clean_submissions
