SELECT * FROM portal_users
WHERE NOT internal_test AND lower(first_name) != 'test' AND lower(last_name) != 'test'
