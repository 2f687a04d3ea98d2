WITH known AS (SELECT DISTINCT kit_code AS code, (kit_code).lower().$narrow AS text FROM coded_inventory),
unknown AS (
    SELECT submission_id, kit_code, (kit_code).lower().$narrow AS text
    FROM clean_submissions WHERE kit_code NOT IN (SELECT code FROM known)
)
SELECT submission_id, code AS candidate_code, kit_code AS typed_code,
       CASE WHEN length(kit_code) < length(code) THEN 'dropped'
            WHEN length(kit_code) > length(code) THEN 'added'
            WHEN levenshtein(u.text, k.text) = 1 THEN 'changed' ELSE 'swapped' END AS slip,
       count(*) OVER (PARTITION BY submission_id) AS candidates
FROM unknown u JOIN known k ON damerau_levenshtein(u.text, k.text) = 1
