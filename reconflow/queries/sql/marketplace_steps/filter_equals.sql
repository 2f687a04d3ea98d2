SELECT * FROM market_registrations WHERE status = 'REGISTERED'
