SELECT submission_id, dob, lmp FROM typed_submissions
