SELECT user_number,
       CASE WHEN sheet_row IN (SELECT sheet_row FROM take_batch) THEN 1 ELSE 2 END AS run_number,
       sheet_row, order_name
FROM registered_buyers JOIN marketplace_order_batch USING (user_number) WHERE user_number >= 5
