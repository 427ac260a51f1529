SELECT loan_id, loan_closed_dt, settled_dt, booked_balance AS final_balance,
    CASE
        WHEN loan_closed_dt IS NULL THEN 'not_closed'
        WHEN settled_dt IS NULL THEN 'closed_with_balance'
        ELSE if(loan_closed_dt < settled_dt, 'closed_early', 'closed_late')
    END AS finding
FROM loan_lifetime_totals JOIN loan_settlements USING (loan_id)
WHERE loan_closed_dt IS DISTINCT FROM settled_dt
