SELECT c.id AS submission_id,
       arg_min(answer, place) FILTER (question_name = 'patientsName') AS patientsName,
       arg_min(answer, place) FILTER (question_name = 'patientsEmail') AS patientsEmail,
       arg_min(answer, place) FILTER (question_name = 'patientsDob') AS patientsDob,
       arg_min(answer, place) FILTER (question_name = 'patientsLmp') AS patientsLmp,
       arg_min(answer, place) FILTER (question_name = 'imagingCenters') AS imagingCenters,
       arg_min(answer, place) FILTER (question_name = 'kitCode25') AS kitCode25,
       arg_min(answer, place) FILTER (question_name = 'kitCode43') AS kitCode43,
       arg_min(answer, place) FILTER (question_name = 'panelTest') AS panelTest
FROM newest_copies c LEFT JOIN submission_questions USING (id)
GROUP BY c.id
