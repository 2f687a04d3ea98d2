SELECT * FROM sync_run_summary WHERE channel = 'market'
