SELECT loan_id, first_dt, loan_closed_dt, COLUMNS('^cumm_(.*)') AS "total_\1",
    (cumm_grs_disb_amt - list_sum([cumm_prin_pmt, cumm_prin_bal_adj, cumm_prin_refi, cumm_prin_chrg_off]))::DECIMAL(28,
        2)
        AS booked_balance
FROM daily_running_totals JOIN rolled_loans USING (loan_id)
WHERE snapshot_dt = last_dt
