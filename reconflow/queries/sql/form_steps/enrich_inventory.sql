SELECT kit_code, submission_id, device_id AS sample_number,
       return_shipping AS return_tracking_number, exp_date AS expiration_date
FROM clean_submissions LEFT JOIN coded_inventory USING (kit_code)
