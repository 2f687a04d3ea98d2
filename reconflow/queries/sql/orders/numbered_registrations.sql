SELECT * REPLACE ((user_number).$strip::BIGINT AS user_number)
FROM market_registrations WHERE regexp_full_match((user_number).$strip, '[0-9]{1,18}')
