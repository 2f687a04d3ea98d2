WITH names AS MATERIALIZED (
    SELECT DISTINCT account_id, (account_name).$fold.$narrow AS text FROM latest_prices
), scored AS (
    SELECT a.account_id AS account_id_a, b.account_id AS account_id_b, a.text = b.text AS same,
           greatest(length(a.text), length(b.text)) AS n,
           ((200 * (n - levenshtein(a.text, b.text)) + n) // (2 * n))::INT AS score
    FROM names a JOIN names b ON a.account_id < b.account_id WHERE a.text != '' AND b.text != ''
)
SELECT account_id_a, account_id_b, max(score) AS score, bool_or(same) AS same_name
FROM scored WHERE score >= 90 GROUP BY 1, 2
