-- In whole cents, with the rate in millionths.
WITH RECURSIVE dues AS (
    SELECT loan_id, pmt_number, end_dt, row_number() OVER w AS step,
        end_dt - lag(end_dt, 1, accrual_start_date) OVER w AS days,
        (coalesce(schd_pmt_amt, 0)::DECIMAL(28, 2) * 100)::HUGEINT AS due,
        (loan_amount::DECIMAL(28, 2) * 100)::HUGEINT AS lent,
        (contractual_interest_rate::VARCHAR::DECIMAL(28, 4) * 10000)::HUGEINT AS rate
    FROM billing_periods JOIN loan_account USING (loan_id)
    WHERE loan_amount > 0 AND contractual_interest_rate >= 0 AND end_dt > accrual_start_date
    WINDOW w AS (PARTITION BY loan_id ORDER BY end_dt)
),
lines AS (
    SELECT loan_id, 0::BIGINT AS step, lent AS opening, 0::HUGEINT AS interest,
        0::HUGEINT AS principal FROM dues WHERE step = 1
    UNION ALL
    SELECT d.loan_id, d.step, l.opening - l.principal AS balance,
        (2 * balance * rate * days + 365000000) // 730000000 AS charge,
        least(greatest(due - charge, 0), balance)
    FROM lines l JOIN dues d ON d.loan_id = l.loan_id AND d.step = l.step + 1
)
SELECT loan_id, pmt_number, end_dt, (COLUMNS('_(bal|due)$')::DECIMAL(28, 0) * 0.01)::DECIMAL(18, 2)
FROM (
    SELECT loan_id, pmt_number, end_dt, opening AS opening_bal, interest AS int_due, principal AS prin_due,
        opening - principal AS closing_bal
    FROM lines JOIN dues USING (loan_id, step)
)
