WITH typed AS (
    SELECT account_name AS typed_name, count(*) AS submissions, (account_name).$fold AS text
    FROM clean_submissions JOIN fuzzy_variant_match USING (submission_id)
    WHERE variant_id IS NULL AND account_name IS NOT NULL GROUP BY account_name
), priced AS (
    SELECT DISTINCT account_id, (account_name).$fold AS text FROM latest_prices
), trigrams AS (
    SELECT DISTINCT text, substr(text, start, 3) AS trigram
    FROM (SELECT text FROM typed UNION SELECT text FROM priced), range(1, length(text) - 1) r(start)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY text) AS size FROM trigrams
), pairs AS (
    SELECT typed_name, submissions, account_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM typed JOIN sized a USING (text) JOIN sized b USING (trigram)
    JOIN priced ON priced.text = b.text
    GROUP BY typed_name, submissions, account_id, b.text, a.size, b.size
)
SELECT typed_name,
       row_number() OVER (PARTITION BY typed_name ORDER BY max(similarity) DESC, account_id)::INT
           AS position,
       account_id, max(similarity) AS similarity, submissions
FROM pairs WHERE similarity >= 0.5 GROUP BY typed_name, account_id, submissions
QUALIFY position <= 3
