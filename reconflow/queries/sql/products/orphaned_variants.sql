WITH marked AS (
    SELECT *, product_id IN (SELECT product_id FROM store_listings WHERE env = 'prd') AS listed
    FROM latest_variants
)
SELECT variant_id, product_id, title, sku, update_ts,
       (SELECT count(*) FROM fuzzy_variant_match m JOIN clean_submissions USING (submission_id)
        WHERE m.variant_id = v.variant_id
          AND submitted_at > TIMESTAMP '2023-05-31 16:30:00') AS recent_submissions,
       (SELECT max(other.variant_id) FROM marked other
        WHERE other.listed AND other.account_id = v.account_id
          AND other.product_short_name = v.product_short_name) AS replacement_variant_id
FROM marked v WHERE NOT listed
