SELECT coalesce(COLUMNS(*)::VARCHAR, '') AS "\0" FROM attach_outcomes
