-- The roll without its interest side.
FROM daily_loan_status JOIN principal_roll USING (loan_id, snapshot_dt)
