SELECT form_id, question_id, coalesce(question_name, '') AS question_name,
       count(DISTINCT id) AS submissions,
       count(DISTINCT id) FILTER (answer IS NOT NULL) AS answered,
       count(DISTINCT id) FILTER (answer_type = 'OBJECT') AS object_answers,
       min((created_at).$time) AS first_seen, max((created_at).$time) AS last_seen
FROM submission_questions GROUP BY 1, 2, 3
