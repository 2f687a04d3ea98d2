SELECT * REPLACE ((kit_code).$key AS kit_code) FROM kit_inventory WHERE (kit_code).$key IS NOT NULL
