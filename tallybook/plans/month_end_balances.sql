FROM build_daily_bal_roll WHERE snapshot_dt = last_day(snapshot_dt)
