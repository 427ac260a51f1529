SELECT loan_id, loan_transaction_date, loan_reversal_date, revs_flag,
    coalesce(sum(COLUMNS('^(prin|int)_')), 0)::DECIMAL(28, 2), count(*) AS row_count
FROM payment_split
GROUP BY ALL
