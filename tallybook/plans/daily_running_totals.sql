WITH standing AS (
    SELECT loan_id, loan_transaction_date AS snapshot_dt, grs_disb_amt, net_disb_amt, prin_pmt, int_pmt, prin_bal_adj,
        COLUMNS('_refi$'), COLUMNS('_chrg_off$'), COLUMNS('_recovery_pmt$'), int_reschd_adj
    FROM build_loan_transactions WHERE revs_flag = 0
),
days AS (
    SELECT loan_id, snapshot_dt, coalesce(COLUMNS('^(prin|int|grs|net)_'), 0)
    FROM loan_day_spine LEFT JOIN standing USING (loan_id, snapshot_dt)
)
SELECT *, (sum(COLUMNS('^(prin|int|grs)_.*')) OVER (PARTITION BY loan_id ORDER BY snapshot_dt))::DECIMAL(28, 2)
    AS "cumm_\0"
FROM days
