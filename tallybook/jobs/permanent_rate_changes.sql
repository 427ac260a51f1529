SELECT c.loan_id, c.chng_dt,
    (
        SELECT max(t.loan_transaction_date) + 1 FROM build_loan_transactions t
        WHERE t.loan_id = c.loan_id AND t.revs_flag = 0 AND t.loan_transaction_date < c.chng_dt
    ) AS chng_dt_adj,
    c.curr_int_rate, c.prev_int_rate
FROM net_rate_changes c
WHERE EXISTS (FROM repayment_schedule s WHERE s.loan_id = c.loan_id AND s.due_date = c.chng_dt + 1)
