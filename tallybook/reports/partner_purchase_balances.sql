SELECT date_trunc('month', purchase_date)::DATE AS month_start, bank_partner_name, count(*) AS loan_count,
    sum(r.prin_end_bal)::DECIMAL(28, 2) AS prin_end_bal,
    sum(r.prin_end_bal * coalesce(retention_percentage, 0) / 100) AS retained_bal
FROM principal_roll r JOIN build_loan_dimension USING (loan_id)
WHERE snapshot_dt = purchase_date
GROUP BY ALL
