SELECT account_id, product_short_name, price, 'SKU-' || product_short_name AS sku, barcode, list_price
FROM latest_prices JOIN product_list USING (product_short_name)
