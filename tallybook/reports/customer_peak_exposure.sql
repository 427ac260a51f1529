WITH days AS (
    SELECT customer_id, snapshot_dt, count(*) AS loans, count(*) FILTER (prin_end_bal > 0) AS owing,
        sum(greatest(prin_end_bal, 0))::DECIMAL(28, 2) AS exposure
    FROM principal_roll JOIN build_loan_dimension USING (loan_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, max(loans) AS loan_count, max(exposure) AS peak_exposure,
    first(snapshot_dt ORDER BY exposure DESC, snapshot_dt) AS peak_dt, max(owing) AS max_concurrent_loans,
    last(exposure ORDER BY snapshot_dt) AS current_exposure
FROM days
GROUP BY customer_id
