SELECT loan_id, (row_number() OVER w)::INT AS pmt_number, lag(due_date + 1, 1, DATE '1990-12-31') OVER w AS start_dt,
    due_date AS end_dt, last(total_installment ORDER BY createddate, schedule_id) AS schd_pmt_amt
FROM repayment_schedule
WHERE loan_id IS NOT NULL AND due_date IS NOT NULL
GROUP BY loan_id, due_date
WINDOW w AS (PARTITION BY loan_id ORDER BY due_date)
