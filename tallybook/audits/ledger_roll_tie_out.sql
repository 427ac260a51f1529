SELECT CASE
        WHEN revs_flag = 1 THEN 'reversed'
        WHEN loan_id IS NULL OR loan_transaction_date IS NULL THEN 'no_key'
        WHEN loan_name IS NULL THEN 'unknown_loan'
        WHEN first_dt IS NULL THEN 'loan_not_rolled'
        WHEN loan_transaction_date < first_dt THEN 'before_first_day'
        WHEN loan_transaction_date > last_dt THEN 'after_last_day'
        ELSE if(loan_transaction_date > loan_closed_dt, 'after_close', 'rolled')
    END AS disposition,
    count(*) AS row_count, count(DISTINCT loan_id) AS loan_count, sum(grs_disb_amt)::DECIMAL(28, 2) AS grs_disb_amt,
    sum(COLUMNS('^(prin_pmt|int_pmt|prin_refi|prin_chrg_off)$'))::DECIMAL(28, 2)
FROM build_loan_transactions LEFT JOIN loan_account USING (loan_id) LEFT JOIN rolled_loans USING (loan_id)
GROUP BY ALL
