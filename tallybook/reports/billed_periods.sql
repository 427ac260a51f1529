-- The periods that asked for money and fell due while their loan was open, with payment and verdict.
SELECT b.*, p.cumm_tot_pmt AS paid_amt, v.paid_in_full_flag, v.event_dt
FROM billing_periods b
JOIN instalment_verdicts v USING (loan_id, pmt_number)
JOIN daily_loan_status s ON s.loan_id = b.loan_id AND s.snapshot_dt = b.end_dt
JOIN period_payment_progress p ON p.loan_id = b.loan_id AND p.snapshot_dt = b.end_dt
WHERE b.schd_pmt_amt > 0 AND s.status IN ('ACTIVE', 'PAST DUE')
