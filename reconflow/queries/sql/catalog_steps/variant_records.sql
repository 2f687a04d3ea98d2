SELECT product_short_name, account_id || '|' || account_name AS option1, account_id AS title, barcode,
       'SKU-' || product_short_name AS sku, list_price AS compare_at_price, price,
       'manual' AS fulfillment_service, true AS taxable
FROM publishable_prices
