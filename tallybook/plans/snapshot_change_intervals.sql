WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_dt)
        - row_number() OVER (PARTITION BY loan_id, maturity_date_current, closed_date,
            interest_rate ORDER BY snapshot_dt) AS run
    FROM snapshot_loan_account
)
SELECT loan_id, min(snapshot_dt) AS start_dt,
    coalesce(lead(min(snapshot_dt)) OVER (PARTITION BY loan_id ORDER BY min(snapshot_dt)) - 1, DATE '9999-12-31')
        AS end_dt,
    maturity_date_current, closed_date, interest_rate, count(*) AS snapshot_count
FROM numbered
GROUP BY loan_id, run, maturity_date_current, closed_date, interest_rate
