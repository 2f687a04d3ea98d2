WITH on_forms AS (
    SELECT kit_code, count(DISTINCT email) AS emails FROM clean_submissions GROUP BY 1
), on_orders AS (
    SELECT kit_code, count(DISTINCT order_id) AS orders FROM portal_order_details GROUP BY 1
), on_sheet AS (
    SELECT kit_code, count(*) AS entries,
           count(DISTINCT device_id) FILTER ((device_id).$strip != '') AS devices
    FROM coded_inventory GROUP BY 1
)
SELECT kit_code, coalesce(emails, 0) AS form_emails, coalesce(orders, 0) AS portal_order_count,
       coalesce(entries, 0) AS inventory_rows, coalesce(devices, 0) AS inventory_devices
FROM on_forms FULL JOIN on_orders USING (kit_code) FULL JOIN on_sheet USING (kit_code)
WHERE kit_code IS NOT NULL AND (emails > 1 OR orders > 1 OR entries > 1)
