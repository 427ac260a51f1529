-- What SQL users of the five published tables can check them by.
SELECT table_name, row_count, loan_count, last_dt,
    CASE table_name
        WHEN 'loan_transactions' THEN (SELECT coalesce(sum(prin_pmt), 0) FROM build_loan_transactions)
        WHEN 'daily_bal_roll' THEN (SELECT coalesce(sum(prin_pmt), 0) FROM principal_roll)
    END::DECIMAL(28, 2) AS prin_pmt
FROM nightly_rebuild
