SELECT env, response_id, received_at, p.key::INT AS place,
       TRY_CAST(p.value ->> 'id' AS BIGINT) AS product_id, p.value ->> 'title' AS title,
       p.value ->> 'product_type' AS product_type,
       CASE WHEN json_type(p.value, '$.tags') = 'ARRAY' THEN p.value ->> '$.tags[*]'
            ELSE string_split(coalesce(p.value ->> 'tags', ''), ',') END AS raw_tags
FROM (SELECT * FROM store_responses WHERE kind = 'list_products' AND status_code = 200),
     json_each(TRY_CAST(body AS JSON), '$.products') p
WHERE product_id IS NOT NULL
