WITH texts(text) AS (
    SELECT concat(email, account_name, kit_code) FROM typed_submissions
    UNION ALL SELECT title FROM variant_history
    UNION ALL SELECT account_name FROM price_history
    UNION ALL SELECT email FROM portal_users
    UNION ALL SELECT kit_code FROM kit_inventory
), letters AS (
    SELECT DISTINCT unnest(regexp_extract_all(lower(text), '[^\x00-\x7f]')) AS letter FROM texts
)
SELECT (SELECT coalesce(string_agg(letter, ''), '') FROM letters) AS wide,
       array_to_string([chr(code::INT) FOR code IN range(65, 91) || range(14, 32) || range(1, 9)], '')
           AS narrow
