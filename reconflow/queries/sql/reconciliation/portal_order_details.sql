SELECT * FROM join_order_details WHERE ordered_at >= TIMESTAMP '2023-05-01'
