SELECT email, count(*) AS estimated_submissions,
       (SELECT count(*) FROM clean_submissions) AS total_submissions
FROM clean_submissions GROUP BY email
HAVING count(*) >= greatest(10, 0.0001 * (SELECT count(*) FROM clean_submissions))
