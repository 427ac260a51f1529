SELECT * EXCLUDE (trans_number) FROM net_rate_changes
