WITH months AS (
    SELECT date_trunc('month', first_dt)::DATE AS vintage, app_risk_segment,
        datediff('month', first_dt, snapshot_dt)::INT AS months_on_book,
        count(DISTINCT loan_id) AS loan_count, sum(grs_disb_amt) AS disbursed, sum(prin_chrg_off) AS lost
    FROM principal_roll JOIN rolled_loans USING (loan_id) JOIN loan_risk_bands USING (loan_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (disbursed, lost),
    (sum(disbursed) OVER (PARTITION BY vintage, app_risk_segment))::DECIMAL(28, 2) AS disbursed_amt,
    (sum(lost) OVER (PARTITION BY vintage, app_risk_segment ORDER BY months_on_book))::DECIMAL(28, 2)
        AS cumm_charged_off,
    cumm_charged_off / nullif(disbursed_amt, 0) AS loss_rate
FROM months
