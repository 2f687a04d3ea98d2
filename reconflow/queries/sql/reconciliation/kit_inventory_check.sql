WITH entries AS (
    SELECT * FROM typed_inventory QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY kit_code)
)
SELECT submission_id, kit_code, sample_number, expires_on,
       (expires_on - submitted_at::DATE)::INT AS days_left,
       CASE WHEN kit_code IS NULL THEN 'no_code' WHEN sheet_row IS NULL THEN 'unknown_kit'
            WHEN expires_on IS NULL THEN 'no_expiry' WHEN days_left < 0 THEN 'expired'
            ELSE 'ok' END AS state
FROM clean_submissions LEFT JOIN entries USING (kit_code)
