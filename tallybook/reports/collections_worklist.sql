SELECT state, (row_number() OVER (PARTITION BY state ORDER BY prin_end_bal DESC, dpd DESC, loan_id))::INT AS list_rank,
    loan_id, dpd, prin_end_bal
FROM daily_positions JOIN build_loan_dimension USING (loan_id)
WHERE snapshot_dt = $run_date - 1 AND prin_end_bal > 0 AND dpd >= 2
QUALIFY list_rank <= 5
