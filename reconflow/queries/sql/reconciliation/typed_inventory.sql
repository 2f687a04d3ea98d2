SELECT sheet_row, kit_code, nullif(device_id, '') AS sample_number,
       nullif(return_shipping, '') AS return_tracking_number,
       (exp_date).$strip.regexp_extract('^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})$')
           .try_strptime(['%Y-%m-%d', '%m/%d/%Y'])::DATE AS expires_on
FROM coded_inventory
