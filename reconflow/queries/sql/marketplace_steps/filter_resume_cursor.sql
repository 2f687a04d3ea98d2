SELECT * FROM numbered_registrations WHERE user_number >= 5
