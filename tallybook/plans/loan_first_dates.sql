SELECT *, (first_due_dt - first_dt)::INT AS days_to_first_due
FROM (
    SELECT loan_id, first_dt, (SELECT min(due_date) FROM repayment_schedule s WHERE s.loan_id = l.loan_id)
        AS first_due_dt
    FROM rolled_loans l
)
