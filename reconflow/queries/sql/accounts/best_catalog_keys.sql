WITH keys AS (
    SELECT account_name || '|' || product_short_name AS typed_key FROM clean_submissions
    UNION SELECT 'Marketplace Direct|standard'
), typed AS MATERIALIZED (SELECT *, (typed_key).$fold.$narrow AS a FROM keys),
offered AS MATERIALIZED (SELECT matched_key, (matched_key).$fold.$narrow AS b FROM catalog_keys),
scored AS (
    SELECT typed_key, matched_key, greatest(length(a), length(b)) AS n,
           ((200 * (n - levenshtein(a, b)) + n) // (2 * n))::INT AS score
    FROM typed, offered WHERE a != '' AND b != ''
)
SELECT typed_key, score, catalog_keys.* FROM scored JOIN catalog_keys USING (matched_key)
WHERE score >= 85
QUALIFY row_number() OVER (PARTITION BY typed_key ORDER BY score DESC, matched_key) = 1
