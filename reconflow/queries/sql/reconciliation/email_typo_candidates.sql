WITH customers AS (
    SELECT DISTINCT email AS portal_email, (email).$narrow AS text FROM portal_order_details
    WHERE order_number IS NOT NULL AND store_order_name IS NOT NULL
), typed AS (
    SELECT submission_id, email, (email).$narrow AS text FROM pending_submissions
), pairs AS (
    SELECT submission_id, email, portal_email, levenshtein(t.text, c.text)::INT AS distance
    FROM typed t, customers c
)
SELECT *, count(*) OVER (PARTITION BY submission_id) AS candidates
FROM pairs WHERE distance IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY distance, portal_email) = 1
