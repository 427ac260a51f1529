SELECT loan_id,
    max(loan_transaction_date) FILTER (greatest(prin_chrg_off, int_chrg_off) > 0) AS co_date,
    max(loan_transaction_date) FILTER (greatest(prin_refi, int_refi) > 0) AS refi_date,
    max(loan_transaction_date) FILTER (greatest(prin_pmt, int_pmt) > 0) AS max_pmt_date
FROM build_loan_transactions
WHERE loan_id IS NOT NULL
GROUP BY loan_id
HAVING coalesce(co_date, refi_date, max_pmt_date) IS NOT NULL
