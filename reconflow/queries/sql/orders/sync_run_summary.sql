WITH inputs AS (
    SELECT 'form' AS channel, count(*) AS rows_read FROM form_submissions
    UNION ALL SELECT 'market', count(*) FROM market_registrations
), counted AS (
    SELECT channel, rows_read, count(request_key) AS due,
           count(request_key) - count(variant_id) AS unmatched, count(variant_id) AS attempted,
           count(variant_id) FILTER (order_id IS NOT NULL) AS created,
           count(variant_id) FILTER (order_id IS NULL) AS failed
    FROM inputs LEFT JOIN due_requests USING (channel) LEFT JOIN request_outcomes USING (request_key)
    GROUP BY 1, 2
)
SELECT *, format('The {} job attempted {} orders: {} were created and {} failed.',
                 channel, attempted, created, failed) AS notice
FROM counted
