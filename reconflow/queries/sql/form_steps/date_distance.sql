SELECT submission_id, response_id, order_name,
       abs(submitted_at::DATE - received_at::DATE)::INT AS days_apart
FROM clean_submissions JOIN parse_order_responses ON request_key = 'form:' || submission_id
WHERE created
