SELECT DISTINCT title, account_id, account_name FROM timed_variants
