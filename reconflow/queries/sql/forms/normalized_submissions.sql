SELECT submission_id, (created_at).$time AS submitted_at, (first_name).$key AS first_name,
       (last_name).$key AS last_name, (email).$email AS email, dob, lmp,
       (account_name).$key AS account_name, (kit_code).$key AS kit_code, product_short_name
FROM flatten_submissions
