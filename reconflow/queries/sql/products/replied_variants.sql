SELECT response_id, received_at, v.key::INT AS place, TRY_CAST(v.value ->> 'id' AS BIGINT) AS id,
       TRY_CAST(v.value ->> 'product_id' AS BIGINT) AS product_id, v.value ->> 'title' AS title,
       v.value ->> 'sku' AS sku, TRY_CAST(v.value ->> 'price' AS DECIMAL(12, 2)) AS price, env,
       product_short_name
FROM (SELECT *, TRY_CAST(body AS JSON) ->> '$.product.product_type' AS product_short_name
      FROM store_responses WHERE kind = 'create_product' AND status_code IN (200, 201)),
     json_each(TRY_CAST(body AS JSON), '$.product.variants') v
WHERE TRY_CAST(v.value ->> 'id' AS BIGINT) IS NOT NULL
