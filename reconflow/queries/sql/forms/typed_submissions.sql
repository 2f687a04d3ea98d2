SELECT submission_id, form_id, status, fetched_at, created_at,
       TRY_CAST(patientsName AS JSON) ->> 'first' AS first_name,
       TRY_CAST(patientsName AS JSON) ->> 'last' AS last_name,
       patientsEmail AS email,
       TRY_CAST(patientsDob AS JSON) ->> 'datetime' AS dob,
       TRY_CAST(patientsLmp AS JSON) ->> 'datetime' AS lmp,
       imagingCenters AS account_name,
       coalesce(kitCode25, kitCode43) AS kit_code,
       CASE WHEN form_id = '700100' THEN 'standard'
            WHEN form_id = '700200' AND panelTest ILIKE '%plus%' THEN 'panel_plus'
            WHEN form_id = '700200' THEN 'panel_basic' END AS product_short_name
FROM pivot_answers JOIN newest_copies ON id = submission_id
