WITH postings AS (
    SELECT *, loan_transaction_date AS posting_dt, 1 AS sign FROM build_loan_transactions
    UNION ALL
    SELECT *, greatest(loan_transaction_date, loan_reversal_date), -1 FROM build_loan_transactions WHERE revs_flag = 1
),
entries AS (
    SELECT left(coalesce(legal_entity, lookup_name), 25) AS entity, posting_dt, sign * amount AS signed, debit, credit
    FROM postings LEFT JOIN loan_account USING (loan_id) LEFT JOIN loan_lookup ON lookup_id = branch_id, LATERAL (
        VALUES (grs_disb_amt, 'PRINCIPAL', 'FUNDING'), (prin_pmt, 'CASH', 'PRINCIPAL'), (int_pmt, 'CASH', 'INTEREST'),
            (prin_refi, 'FUNDING', 'PRINCIPAL'), (int_refi, 'FUNDING', 'INTEREST'),
            (prin_bal_adj, 'LOSSES', 'PRINCIPAL'), (prin_chrg_off, 'LOSSES', 'PRINCIPAL'),
            (prin_recovery_pmt, 'CASH', 'LOSSES'), (int_recovery_pmt, 'CASH', 'LOSSES')
    ) rules(amount, debit, credit)
    WHERE loan_transaction_date IS NOT NULL AND posting_dt < $run_date AND amount != 0
),
lines AS (
    SELECT entity, posting_dt, debit AS account, signed FROM entries
    UNION ALL SELECT entity, posting_dt, credit, -signed FROM entries
)
SELECT entity AS legal_entity, account, posting_dt, sum(greatest(signed, 0))::DECIMAL(28, 2) AS debit_amt,
    sum(greatest(-signed, 0))::DECIMAL(28, 2) AS credit_amt,
    (sum(sum(signed)) OVER (PARTITION BY entity, account ORDER BY posting_dt))::DECIMAL(28, 2) AS balance
FROM lines GROUP BY entity, account, posting_dt
