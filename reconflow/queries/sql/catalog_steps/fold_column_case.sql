SELECT * FROM latest_variants renamed(
    TITLE, SKU, VARIANT_ID, PRODUCT_ID, PRODUCT_SHORT_NAME, PRICE, UPDATE_TS, ACCOUNT_ID, ACCOUNT_NAME)
