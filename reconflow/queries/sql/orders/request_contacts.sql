SELECT 'form:' || submission_id AS request_key, email, kit_code FROM clean_submissions
UNION ALL
SELECT request_key, (email).$email, NULL FROM registered_buyers
