SELECT DISTINCT payment_id, disbursal_id, p.loan_id AS old_loan_id, d.loan_id AS new_loan_id,
    (d.loan_transaction_date - p.loan_transaction_date)::INT AS days_apart, prin_refi, grs_disb_amt AS disbursed_amt
FROM cleared_disbursals d JOIN loan_account USING (loan_id) JOIN payment_split p ON p.refi_loan_name = loan_name
WHERE p.revs_flag = 0 AND abs(days_apart) <= 3
