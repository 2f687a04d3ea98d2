WITH codes AS (
    SELECT l.order_id, list((k.code).$key) AS codes
    FROM portal_line_items l JOIN portal_fulfillments f ON f.line_item = l.id
    JOIN portal_kits k ON k.id = f.kit_id
    WHERE (k.code).$key IS NOT NULL GROUP BY 1
)
SELECT DISTINCT submission_id, o.id AS order_id, o.order_number,
       CASE WHEN codes.codes IS NULL THEN 'no_kit' ELSE 'other_kit' END AS problem, s.kit_code,
       (SELECT arg_max_null(return_shipping, sheet_row) FROM coded_inventory i
        WHERE i.kit_code = s.kit_code) AS return_tracking_number,
       dob, lmp
FROM clean_submissions s JOIN request_outcomes r ON r.request_key = 'form:' || submission_id
JOIN portal_order_sources source ON source.order_number = r.order_name
JOIN portal_orders o ON o.id = source.order_id
LEFT JOIN codes ON codes.order_id = o.id
WHERE s.kit_code IS NOT NULL AND o.cancelled IS NOT TRUE
  AND list_contains(codes.codes, s.kit_code) IS NOT TRUE
