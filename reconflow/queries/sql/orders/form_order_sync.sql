SELECT submission_id, coalesce(COLUMNS(* EXCLUDE (submission_id)), '') AS "\0"
FROM (
    SELECT submission_id, order_name, s.account_name, s.first_name, s.last_name, s.email, s.dob, s.lmp,
           s.kit_code, device_id AS sample_number, return_shipping AS return_tracking_number,
           exp_date AS expiration_date, created_at AS order_submitted_at
    FROM clean_submissions s SEMI JOIN pending_submissions USING (submission_id)
    JOIN fuzzy_variant_match USING (submission_id) JOIN flatten_submissions USING (submission_id)
    LEFT JOIN request_outcomes ON request_key = 'form:' || submission_id
    LEFT JOIN coded_inventory i ON i.kit_code = s.kit_code
    WHERE variant_id IS NOT NULL
)
