SELECT table_name, folder, count(*) AS row_count
FROM (
    SELECT 'payment_transaction', date_trunc('month', transaction_date)::DATE::VARCHAR FROM payment_transaction
    UNION ALL SELECT 'account_history', field FROM account_history
    UNION ALL SELECT 'snapshot_loan_account', snapshot_dt::VARCHAR FROM snapshot_loan_account
) filed(table_name, folder)
GROUP BY ALL
