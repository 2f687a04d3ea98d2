WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY product_short_name ORDER BY title) + 249) // 250 AS page
    FROM variant_records
)
SELECT product_short_name, page, count(*) AS variant_count, min(title) AS first_account_id,
       max(title) AS last_account_id,
       '[' || string_agg(format(
           '{{"option1":{},"title":{},"barcode":"{}","sku":"{}","compare_at_price":{},"price":{},'
               || '"fulfillment_service":"manual","taxable":true}}',
           to_json(option1), to_json(title), barcode, sku, compare_at_price::TEXT, price::TEXT
       ), ',' ORDER BY title) || ']' AS variants
FROM numbered GROUP BY 1, 2
