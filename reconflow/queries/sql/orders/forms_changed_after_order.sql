WITH copies AS (
    SELECT DISTINCT id, fetched_at, form_id, status, answers FROM form_submissions
    WHERE form_id IN ('700100', '700200')
), answered AS (
    SELECT c.id, fetched_at, q.value ->> 'name' AS name, arg_min(q.value ->> 'answer', q.id) AS answer
    FROM copies c,
         json_each(CASE WHEN json_type(TRY_CAST(answers AS JSON)) = 'OBJECT' THEN answers END) q
    GROUP BY ALL
), by_name AS (
    SELECT id, fetched_at, map(list(coalesce(name, '?')), list(answer)) AS a FROM answered GROUP BY ALL
), fields AS (
    SELECT id, fetched_at, a IS NOT NULL AS has_answers, unnest(map_entries(MAP {
        'first_name': (TRY_CAST(a['patientsName'] AS JSON) ->> 'first').$key,
        'last_name': (TRY_CAST(a['patientsName'] AS JSON) ->> 'last').$key,
        'email': (a['patientsEmail']).$email,
        'dob': TRY_CAST(a['patientsDob'] AS JSON) ->> 'datetime',
        'lmp': TRY_CAST(a['patientsLmp'] AS JSON) ->> 'datetime',
        'account_name': (a['imagingCenters']).$key,
        'kit_code': (coalesce(a['kitCode25'], a['kitCode43'])).$key,
        'product_short_name': CASE WHEN form_id = '700100' THEN 'standard'
            WHEN a['panelTest'] ILIKE '%plus%' THEN 'panel_plus' ELSE 'panel_basic' END,
        'status': status
    }), recursive := true)
    FROM copies LEFT JOIN by_name USING (id, fetched_at)
), compared AS (
    SELECT id, order_name, max(fetched_at) FILTER (fetched_at <= confirmed_at) AS ordered_copy,
           max(fetched_at) AS newest_copy
    FROM copies JOIN request_outcomes ON request_key = 'form:' || id GROUP BY ALL
)
SELECT c.id AS submission_id, old.key AS field, order_name, old.value AS ordered_value,
       new.value AS current_value
FROM compared c
JOIN fields old ON old.id = c.id AND old.fetched_at = ordered_copy
JOIN fields new ON new.id = c.id AND new.fetched_at = newest_copy AND new.key = old.key
WHERE old.value IS DISTINCT FROM new.value AND CASE old.key
    WHEN 'status' THEN old.value IN ('ACTIVE', 'ARCHIVED', 'CUSTOM')
        AND coalesce(new.value, '') NOT IN ('ACTIVE', 'ARCHIVED', 'CUSTOM')
    ELSE old.has_answers AND new.has_answers END
