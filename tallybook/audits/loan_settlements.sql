-- Per loan, the first day from which its booked principal never rises above 0 again.
SELECT loan_id, min(snapshot_dt) FILTER (highest_from_here <= 0) AS settled_dt
FROM (
    SELECT loan_id, snapshot_dt,
        max(cumm_grs_disb_amt - list_sum([cumm_prin_pmt, cumm_prin_bal_adj, cumm_prin_refi, cumm_prin_chrg_off]))
            OVER (PARTITION BY loan_id ORDER BY snapshot_dt DESC) AS highest_from_here
    FROM daily_running_totals
)
GROUP BY ALL
