SELECT * FROM drop_test_submissions WHERE email IS NOT NULL AND submitted_at IS NOT NULL
