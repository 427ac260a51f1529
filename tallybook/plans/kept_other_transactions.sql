SELECT txn_id, loan_id, txn_date AS loan_transaction_date,
    if(reversed, timezone('UTC', modified_ts)::DATE, NULL) AS loan_reversal_date,
    coalesce(reversed, false)::INT AS revs_flag,
    txn_type AS tran_type, if(txn_type = 'PrincipalAdjustment-Subtract', txn_amt, 0) AS prin_bal_adj,
    charged_off_principal AS prin_chrg_off, charged_off_interest AS int_chrg_off,
    if(txn_type = 'Reschedule', total_interest_due, 0) AS int_reschd_adj
FROM other_transaction
QUALIFY txn_type = 'PrincipalAdjustment-Subtract' OR (loan_id IS NOT NULL AND txn_date IS NOT NULL AND CASE txn_type
    WHEN 'Reschedule' THEN rank() OVER (PARTITION BY loan_id, txn_type, txn_date ORDER BY createddate DESC) = 1
    WHEN 'Charge Off' THEN txn_date = max(txn_date) FILTER (reversed IS NOT TRUE) OVER (PARTITION BY loan_id, txn_type)
END)
