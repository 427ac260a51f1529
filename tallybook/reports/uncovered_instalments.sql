-- Per open loan, the instalments in force that all its payments together do not cover.
WITH entries AS (SELECT *, timezone('UTC', createddate)::DATE AS entered_dt FROM repayment_schedule),
plans AS (SELECT loan_id, entered_dt FROM entries GROUP BY ALL HAVING count(DISTINCT due_date) > 1),
in_force AS (
    FROM (SELECT loan_id, due_date AS end_dt, max(entered_dt) AS listed_dt FROM entries GROUP BY ALL) due
    ANTI JOIN plans ON plans.loan_id = due.loan_id AND entered_dt > listed_dt AND entered_dt < end_dt
),
dues AS (
    SELECT loan_id, end_dt, sum(schd_pmt_amt) OVER (PARTITION BY loan_id ORDER BY end_dt) AS due_so_far
    FROM billing_periods JOIN in_force USING (loan_id, end_dt) JOIN rolled_loans USING (loan_id)
    WHERE end_dt BETWEEN first_dt AND last_dt AND schd_pmt_amt > 0
),
loans AS (
    SELECT loan_id, dpd, payoff_amt, (total_prin_pmt + total_int_pmt)::DECIMAL(28, 2) AS paid_amt
    FROM daily_loan_status JOIN loan_lifetime_totals USING (loan_id) JOIN settlement_amounts USING (loan_id)
    WHERE snapshot_dt = $run_date - 1
)
SELECT loan_id, coalesce(max(due_so_far), 0)::DECIMAL(28, 2) AS due_amt, paid_amt,
    min(end_dt) FILTER (due_so_far > paid_amt + 0.02 AND coalesce(payoff_amt > 0.02, true)) AS oldest_unpaid_dt,
    least(greatest(due_amt - paid_amt, 0), payoff_amt)::DECIMAL(28, 2) AS arrears_amt,
    coalesce($run_date - oldest_unpaid_dt, 0)::INT AS arrears_dpd, dpd AS roll_dpd
FROM loans LEFT JOIN dues USING (loan_id)
GROUP BY loan_id, paid_amt, payoff_amt, dpd
