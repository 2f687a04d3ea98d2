SELECT order_id, (code).$key AS kit_code
FROM portal_line_items lines
JOIN portal_fulfillments ON line_item = lines.id
JOIN portal_kits kits ON kits.id = kit_id
