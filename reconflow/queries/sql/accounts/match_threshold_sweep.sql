WITH labelled AS (
    SELECT score, b.account_id = r.account_id AS is_correct
    FROM clean_submissions s JOIN request_outcomes r ON request_key = 'form:' || submission_id
    LEFT JOIN best_catalog_keys b ON typed_key = s.account_name || '|' || product_short_name
    WHERE r.account_id IS NOT NULL
), counted AS (
    SELECT threshold::INT AS threshold, (SELECT count(*) FROM labelled) AS labelled,
           (SELECT count(*) FROM labelled WHERE score >= threshold) AS accepted,
           (SELECT count(*) FROM labelled WHERE score >= threshold AND is_correct) AS correct
    FROM range(85, 101) thresholds(threshold)
)
SELECT *, correct / nullif(accepted, 0) AS match_precision,
       correct / nullif(labelled, 0) AS match_recall
FROM counted
