SELECT * FROM variant_history
