SELECT email, count(*) FILTER (NOT by_email) AS by_kit_only,
       count(*) FILTER (NOT by_kit) AS by_email_only, count(*) FILTER (by_kit AND by_email) AS by_both
FROM match_evidence GROUP BY email
