SELECT submission_id, patientsName AS name, first_name AS first, last_name AS last
FROM pivot_answers JOIN typed_submissions USING (submission_id)
