SELECT 'form' AS channel, 'form:' || submission_id AS request_key, variant_id
FROM pending_submissions JOIN fuzzy_variant_match USING (submission_id)
UNION ALL
SELECT 'market', request_key, (SELECT variant_id FROM marketplace_variant) FROM registered_buyers
