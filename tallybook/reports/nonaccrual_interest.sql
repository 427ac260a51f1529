SELECT date_trunc('month', snapshot_dt)::DATE AS month_start, legal_entity, bs_type,
    count(DISTINCT loan_id) AS loan_count, count(*) AS loan_days, coalesce(sum(r.int_charged), 0) AS int_charged
FROM build_daily_bal_roll r JOIN build_loan_dimension USING (loan_id)
WHERE dpd >= 91
GROUP BY ALL
