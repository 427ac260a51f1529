SELECT loan_id, snapshot_dt, closing - int_charged + cleared_today AS int_beg_bal,
    int_charged, int_pmt, int_chrg_off, int_refi, int_reschd_adj::DOUBLE AS int_reschd_adj, closing AS int_end_bal
FROM (
    SELECT *, int_pmt + int_refi + int_chrg_off + int_reschd_adj AS cleared_today,
        cumm_int_charged - (cumm_int_pmt + cumm_int_refi + cumm_int_chrg_off + cumm_int_reschd_adj) AS closing
    FROM interest_accrual
    JOIN interest_true_up USING (loan_id, snapshot_dt)
    JOIN (SELECT loan_id, snapshot_dt, COLUMNS('reschd') FROM daily_running_totals) USING (loan_id, snapshot_dt)
)
