SELECT submission_id, form_id, email, kit_code FROM typed_submissions WHERE form_id = '700100'
UNION ALL BY NAME
SELECT submission_id, form_id, email, kit_code, panelTest AS tier
FROM typed_submissions JOIN pivot_answers USING (submission_id) WHERE form_id = '700200'
