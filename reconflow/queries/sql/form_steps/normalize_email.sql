SELECT id, email, (email).$email AS match_email FROM portal_users
