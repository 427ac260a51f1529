SELECT loan_id, loan_transaction_date, loan_reversal_date, revs_flag, sum(bankruptcy_flag)::BIGINT AS bankruptcy_flag,
    sum(COLUMNS('^(prin|int|grs|net)_'))::DECIMAL(28, 2)
FROM ledger_movements
GROUP BY ALL
