WITH additions AS (
    SELECT DISTINCT txn_id, loan_id, txn_date, txn_amt,
        dense_rank() OVER (PARTITION BY loan_id, txn_date, txn_amt ORDER BY txn_id) AS k
    FROM other_transaction WHERE txn_type = 'PrincipalAdjustment-Add' AND reversed IS NOT TRUE
),
payouts AS (
    SELECT DISTINCT disbursal_id, loan_id, loan_transaction_date AS txn_date, grs_disb_amt AS txn_amt,
        dense_rank() OVER (PARTITION BY loan_id, loan_transaction_date, grs_disb_amt ORDER BY disbursal_id) AS k
    FROM cleared_disbursals
)
SELECT * EXCLUDE (k) FROM additions LEFT JOIN payouts USING (loan_id, txn_date, txn_amt, k)
