WITH balances AS (
    SELECT loan_id, snapshot_dt, 'principal' AS balance_type, status, prin_beg_bal::DOUBLE AS opening,
        prin_end_bal::DOUBLE AS closing
    FROM build_daily_bal_roll
    UNION ALL
    SELECT loan_id, snapshot_dt, 'interest', status, int_beg_bal, int_end_bal FROM build_daily_bal_roll
)
SELECT b.loan_id, b.snapshot_dt, b.balance_type, b.status, if(b.snapshot_dt = first_dt, 0, y.closing) AS prior_close,
    b.opening AS opening_bal, opening_bal - prior_close AS gap
FROM balances b
JOIN rolled_loans USING (loan_id)
LEFT JOIN balances y ON y.loan_id = b.loan_id AND y.balance_type = b.balance_type AND y.snapshot_dt = b.snapshot_dt - 1
WHERE abs(gap) > 0.005
