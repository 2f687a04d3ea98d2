SELECT * FROM normalized_submissions
WHERE first_name IS DISTINCT FROM 'TEST' AND last_name IS DISTINCT FROM 'TEST'
  AND account_name IS DISTINCT FROM 'TEST'
