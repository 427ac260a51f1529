SELECT 'exp_pmt_dts_temp' AS table_name, count(*) AS row_count, count(DISTINCT loan_id) AS loan_count,
    min(exp_pmt_dt) AS first_dt, max(exp_pmt_dt) AS last_dt
FROM due_date_eves
UNION ALL
SELECT 'int_rate_temp_perm_rate', count(*), count(DISTINCT loan_id), min(chng_dt),
    max(chng_dt) FROM permanent_rate_changes
UNION ALL
SELECT 'int_rate_history', count(*), count(DISTINCT loan_id), min(start_dt), max(start_dt) FROM build_int_rate_history
UNION ALL
SELECT 'loan_transactions', count(*), count(DISTINCT loan_id), min(loan_transaction_date), max(loan_transaction_date)
FROM build_loan_transactions
UNION ALL
SELECT 'daily_bal_roll', count(*), count(DISTINCT loan_id), min(snapshot_dt), max(snapshot_dt) FROM loan_day_spine
