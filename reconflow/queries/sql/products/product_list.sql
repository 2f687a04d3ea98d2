SELECT * FROM (VALUES ('standard', 89.00, '0001'), ('panel_basic', 599.00, '0002'),
                      ('panel_plus', 699.00, '0003')) products(product_short_name, list_price, barcode)
