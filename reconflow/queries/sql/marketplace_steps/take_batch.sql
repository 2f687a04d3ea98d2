SELECT * FROM numbered_registrations WHERE user_number >= 5 ORDER BY user_number, sheet_row LIMIT 25
