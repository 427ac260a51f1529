SELECT *, (sum(due_amt) OVER (PARTITION BY bs_type ORDER BY month_start DESC) - due_amt)::DECIMAL(28, 2)
    AS remaining_amt
FROM (
    SELECT bs_type, date_trunc('month', end_dt)::DATE AS month_start, count(DISTINCT loan_id) AS loan_count,
        count(*) AS instalments, coalesce(sum(schd_pmt_amt), 0)::DECIMAL(28, 2) AS due_amt
    FROM billing_periods JOIN daily_loan_status USING (loan_id) JOIN loan_segments USING (loan_id)
    WHERE snapshot_dt = $run_date - 1 AND status IN ('ACTIVE', 'PAST DUE') AND end_dt >= $run_date
    GROUP BY ALL
)
