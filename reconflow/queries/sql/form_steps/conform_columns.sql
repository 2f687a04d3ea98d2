SELECT submission_id, patientsName AS name, patientsEmail AS email, patientsDob AS dob,
       patientsLmp AS lmp, imagingCenters AS account_name,
       coalesce(kitCode25, kitCode43) AS kit_code, panelTest AS tier
FROM pivot_answers
