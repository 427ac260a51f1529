WITH cutoff AS (SELECT date_trunc('month', $run_date - 1)::DATE - 1 AS cutoff_dt),
past AS (
    SELECT loan_id, max(dpd) AS max_dpd, count(*) FILTER (dpd = 31) AS times_over_30
    FROM daily_loan_status, cutoff WHERE snapshot_dt <= cutoff_dt GROUP BY ALL
),
paid AS (
    SELECT loan_id, max(snapshot_dt) AS last_pmt_dt
    FROM period_payment_progress, cutoff WHERE snapshot_dt <= cutoff_dt AND tot_pmt > 0 GROUP BY ALL
),
months AS (
    SELECT loan_id, last_day(cutoff_dt - to_months(back::INT)) AS month_end FROM past, cutoff, range(24) steps(back)
),
histories AS (
    SELECT loan_id, string_agg(
        CASE aging_bucket
            WHEN 'ACTIVE' THEN '0' WHEN '1-30' THEN '1' WHEN '31-60' THEN '2' WHEN '61-90' THEN '3' WHEN '91+' THEN '4'
            ELSE coalesce(left(aging_bucket, 1), '-')
        END, '' ORDER BY month_end DESC
    ) AS pay_history
    FROM months LEFT JOIN aged_month_ends USING (loan_id, month_end) GROUP BY ALL
)
SELECT loan_id, loan_name, legal_entity, loan_start_dt, loan_maturity_date_orig, orig_loan_amt, app_risk_segment,
    status, dpd, curr_int_rate, prin_end_bal, max_dpd, times_over_30, last_pmt_dt, pay_history
FROM build_daily_bal_roll JOIN cutoff ON snapshot_dt = cutoff_dt
JOIN build_loan_dimension USING (loan_id) JOIN loan_maturities USING (loan_id)
JOIN past USING (loan_id) JOIN histories USING (loan_id) LEFT JOIN paid USING (loan_id)
