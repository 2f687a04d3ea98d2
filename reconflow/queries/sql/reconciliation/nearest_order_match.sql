SELECT * FROM evidence_pairs
QUALIFY row_number() OVER (PARTITION BY submission_id
                           ORDER BY days_apart, ordered_at, order_number, order_id) = 1
