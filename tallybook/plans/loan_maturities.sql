SELECT loan_id,
    (SELECT max(due_date) FROM amortization_schedule a WHERE a.app_id = l.app_id AND NOT isdeleted)
        AS loan_maturity_date_orig,
    maturity_date_current AS loan_maturity_date_current, closed_date AS loan_closed_dt,
    interest_rate AS loan_interest_rate
FROM loan_account l LEFT JOIN latest_account_snapshot USING (loan_id)
