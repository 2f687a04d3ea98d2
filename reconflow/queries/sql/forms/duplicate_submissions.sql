WITH marked AS (
    SELECT *, [email, first_name, last_name, product_short_name] AS patient,
           coalesce(submitted_at > lag(submitted_at) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM clean_submissions
    WINDOW in_order AS (PARTITION BY email, first_name, last_name, product_short_name
                        ORDER BY submitted_at, submission_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY patient ORDER BY submitted_at, submission_id) AS burst
    FROM marked
)
SELECT submission_id,
       first(submission_id ORDER BY submitted_at, submission_id) OVER whole AS original_id, email,
       (epoch_us(submitted_at) - epoch_us(min(submitted_at) OVER whole)) // 1000000 AS seconds_after,
       count(*) OVER whole AS burst_size
FROM numbered WINDOW whole AS (PARTITION BY patient, burst)
QUALIFY NOT opens
