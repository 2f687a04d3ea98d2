WITH logged AS (
    SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY received_at, response_id) AS attempt
    FROM parse_order_responses
)
SELECT request_key, attempt::INT AS attempts, created IS TRUE AS created,
       (status_code IN (200, 201) AND NOT logged.created) IS TRUE AS in_doubt, order_name,
       status_code AS last_status_code
FROM due_requests d CROSS JOIN range(1, 4) sends(attempt) LEFT JOIN logged USING (request_key, attempt)
WHERE d.variant_id IS NOT NULL AND (status_code IN (200, 201) OR attempt = 3)
QUALIFY attempt = min(attempt) OVER (PARTITION BY request_key)
