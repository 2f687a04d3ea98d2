WITH replies AS (
    SELECT DISTINCT *, TRY_CAST(body AS JSON) -> 'order' AS given
    FROM store_responses WHERE env = 'prd' AND kind = 'create_order'
), assessed AS (
    SELECT *,
           (status_code IN (200, 201) AND json_type(given, '$.id') IN ('BIGINT', 'UBIGINT')) IS TRUE
               AS created,
           CASE WHEN created THEN given END AS placed, placed -> '$.line_items[0]' AS item
    FROM replies
)
SELECT response_id, request_key, received_at, status_code, created,
       (placed ->> 'id')::BIGINT AS order_id, placed ->> 'name' AS order_name,
       placed ->> 'created_at' AS order_created_at, placed ->> 'financial_status' AS financial_status,
       (placed ->> 'email').$email AS email, TRY_CAST(item ->> 'variant_id' AS BIGINT) AS variant_id,
       item ->> 'sku' AS sku, TRY_CAST(item ->> 'price' AS DECIMAL(12, 2)) AS price,
       (string_split(item ->> 'variant_title', '|')[1]).$strip AS account_id,
       (string_split(item ->> 'variant_title', '|')[2]).$strip.upper() AS account_name
FROM assessed
