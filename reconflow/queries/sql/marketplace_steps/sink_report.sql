SELECT order_name, first_name, last_name, email, order_created_at FROM fill_report_nulls
