WITH days AS (
    SELECT d.loan_id, snapshot_dt, coalesce(pmt_number, 0) AS pmt_number,
        (prin_pmt + int_pmt)::DECIMAL(28, 2) AS tot_pmt,
        if(snapshot_dt = start_dt OR (p.pmt_number = 1 AND snapshot_dt = first_dt), schd_pmt_amt, 0) AS posted
    FROM daily_running_totals d
    JOIN rolled_loans USING (loan_id)
    LEFT JOIN billing_periods p ON p.loan_id = d.loan_id AND snapshot_dt BETWEEN start_dt AND end_dt
)
SELECT * EXCLUDE (posted), (sum(tot_pmt) OVER w)::DECIMAL(28, 2) AS cumm_tot_pmt,
    (sum(posted) OVER w)::DECIMAL(28, 2) AS cumm_schd_pmt_amt,
    coalesce(sum(tot_pmt) OVER w + 0.02 >= sum(posted) OVER w, false)::INT AS paid_in_full_flag
FROM days
WINDOW w AS (PARTITION BY loan_id, pmt_number ORDER BY snapshot_dt)
