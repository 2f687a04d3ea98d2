WITH pairs AS (
    SELECT s.account_name AS typed_name, r.account_name AS booked_name, count(*) AS submissions
    FROM clean_submissions s JOIN request_outcomes r ON request_key = 'form:' || submission_id
    WHERE s.account_name IS NOT NULL AND r.account_name IS NOT NULL GROUP BY ALL
), folded AS (
    SELECT *, (typed_name).$fold.$narrow AS a, (booked_name).$fold.$narrow AS b,
           (typed_name).$fold.string_split(' ').list_sort().array_to_string(' ').$narrow AS sorted_a,
           (booked_name).$fold.string_split(' ').list_sort().array_to_string(' ').$narrow AS sorted_b,
           greatest(length((typed_name).$fold), length((booked_name).$fold)) AS n
    FROM pairs
)
SELECT typed_name, booked_name, submissions,
       ((200 * (n - levenshtein(a, b)) + n) // greatest(2 * n, 1))::INT AS score,
       ((200 * (n - levenshtein(sorted_a, sorted_b)) + n) // greatest(2 * n, 1))::INT AS sorted_score
FROM folded
