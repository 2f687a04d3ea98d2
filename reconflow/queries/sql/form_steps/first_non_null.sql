SELECT submission_id, kitCode25, kitCode43, coalesce(kitCode25, kitCode43) AS kit_code
FROM pivot_answers
