SELECT unnest(['dev', 'beta', 'prd']) AS env
