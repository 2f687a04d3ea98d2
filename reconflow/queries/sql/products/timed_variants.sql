SELECT * REPLACE ((update_ts).$time AS update_ts),
       (string_split(title, '|')[1]).$strip AS account_id,
       (string_split(title, '|')[2]).$strip.upper() AS account_name
FROM variant_history
