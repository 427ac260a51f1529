SELECT loan_id, loan_transaction_date, loan_reversal_date, coalesce(revs_flag, 0) AS revs_flag, tran_type,
    coalesce(bankruptcy_flag, 0)::BIGINT AS bankruptcy_flag,
    coalesce(COLUMNS('^(prin|int)_.*(pmt|refi|adj|off)$'), 0)::DECIMAL(28, 2),
    coalesce(COLUMNS('_disb_amt$'), 0)::DECIMAL(28, 2), coalesce(int_waived, 0)::DECIMAL(28, 2) AS int_waived
FROM (
    SELECT *, 'Payment' AS tran_type FROM payment_split
    UNION ALL BY NAME FROM servicing_events
    UNION ALL BY NAME SELECT *, 'Disbursal' AS tran_type FROM cleared_disbursals
)
