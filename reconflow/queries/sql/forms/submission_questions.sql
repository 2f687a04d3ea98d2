SELECT c.id, c.form_id, c.created_at, q.id AS place, q.key AS question_id,
       q.value ->> 'name' AS question_name, q.value ->> 'answer' AS answer,
       json_type(q.value, '$.answer') AS answer_type
FROM newest_copies c,
     json_each(CASE WHEN json_type(TRY_CAST(answers AS JSON)) = 'OBJECT' THEN answers END) q
