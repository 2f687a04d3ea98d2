SELECT *, 'market:' || user_number AS request_key
FROM numbered_registrations WHERE status = 'REGISTERED'
QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY user_number)
