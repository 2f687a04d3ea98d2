SELECT submission_id, form_id, panelTest AS tier, product_short_name
FROM pivot_answers JOIN typed_submissions USING (submission_id)
