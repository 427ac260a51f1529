WITH RECURSIVE priors AS (
    SELECT l.loan_id, (
        SELECT min(earlier.loan_id) FROM payment_split p JOIN loan_account earlier USING (loan_id)
        WHERE p.revs_flag = 0 AND p.refi_loan_name = l.loan_name AND earlier.accrual_start_date < l.accrual_start_date
    ) AS prior_loan_id
    FROM loan_account l
),
chains AS (
    SELECT *, loan_id AS root_loan_id, 0 AS chain_depth FROM priors WHERE prior_loan_id IS NULL
    UNION ALL
    SELECT p.*, root_loan_id, chain_depth + 1 FROM chains c JOIN priors p ON p.prior_loan_id = c.loan_id
)
SELECT *, count(*) OVER (PARTITION BY root_loan_id) AS chain_size FROM chains
