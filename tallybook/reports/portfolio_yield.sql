SELECT date_trunc('month', snapshot_dt)::DATE AS month_start, app_risk_segment, count(*) AS loan_days,
    sum(r.int_charged) AS int_charged, sum(prin_beg_bal) / max(day(last_day(snapshot_dt))) AS avg_daily_balance,
    36500 * sum(r.int_charged) / sum(prin_beg_bal) AS annual_yield
FROM build_daily_bal_roll r JOIN loan_risk_bands USING (loan_id)
WHERE prin_beg_bal > 0 AND r.int_charged IS NOT NULL
GROUP BY ALL
