SELECT loan_id, count(*) AS ledger_days, min(loan_transaction_date) AS first_dt, max(loan_transaction_date) AS last_dt,
    sum(COLUMNS('^(prin|int|grs|net)_'))::DECIMAL(28, 2)
FROM build_loan_transactions WHERE revs_flag = 0
GROUP BY ALL
