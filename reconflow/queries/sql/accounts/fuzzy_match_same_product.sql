WITH typed AS MATERIALIZED (
    SELECT DISTINCT account_name, product_short_name,
           (account_name).$fold.string_split(' ').list_sort().array_to_string(' ').$narrow AS a
    FROM clean_submissions
), offered AS MATERIALIZED (
    SELECT * RENAME (account_name AS matched_name),
           (account_name).$fold.string_split(' ').list_sort().array_to_string(' ').$narrow AS b
    FROM latest_variants
), scored AS (
    SELECT *, greatest(length(a), length(b)) AS n,
           ((200 * (n - levenshtein(a, b)) + n) // (2 * n))::INT AS score
    FROM typed JOIN offered USING (product_short_name) WHERE a != '' AND b != ''
), best AS (
    SELECT * FROM scored WHERE score >= 90
    QUALIFY row_number() OVER (
        PARTITION BY account_name, product_short_name
        ORDER BY score DESC, matched_name, update_ts DESC NULLS LAST, variant_id DESC) = 1
)
SELECT submission_id, account_name, product_short_name, matched_name, score, variant_id, account_id
FROM clean_submissions JOIN best USING (account_name, product_short_name)
