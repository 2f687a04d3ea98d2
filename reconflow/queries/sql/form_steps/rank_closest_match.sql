SELECT * FROM date_distance
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY days_apart, response_id) = 1
