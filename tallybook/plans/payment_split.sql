SELECT payment_id, loan_id, transaction_date AS loan_transaction_date,
    if(reversed, timezone('UTC', modified_ts)::DATE, NULL) AS loan_reversal_date,
    coalesce(reversed, false)::INT AS revs_flag,
    if(kind = 'regular', principal, NULL) AS prin_pmt, if(kind = 'regular', interest, NULL) AS int_pmt,
    if(kind = 'refinance', principal, NULL) AS prin_refi, if(kind = 'refinance', interest, NULL) AS int_refi,
    if(kind = 'recovery', principal, NULL) AS prin_recovery_pmt,
    if(kind = 'recovery', interest, NULL) AS int_recovery_pmt,
    if(kind = 'refinance', cheque_number[15:26], NULL) AS refi_loan_name
FROM (
    SELECT *, CASE recovery WHEN true THEN 'recovery' WHEN false
        THEN if(refinance_ref IS NULL, 'regular', 'refinance') END AS kind
    FROM payment_transaction
)
