SELECT submission_id, first_name, last_name, account_name, kit_code FROM normalized_submissions
