WITH months AS (
    SELECT date_trunc('month', snapshot_dt)::DATE AS month_start, legal_entity, bs_type,
        coalesce(sum(COLUMNS('^int_(charged|pmt|chrg_off|refi|reschd_adj)$')), 0),
        coalesce(sum(int_end_bal) FILTER (snapshot_dt = last_day(snapshot_dt)), 0) AS closing_bal
    FROM interest_roll JOIN build_loan_dimension USING (loan_id)
    GROUP BY ALL
)
SELECT month_start, legal_entity, bs_type,
    lag(closing_bal, 1, 0) OVER (PARTITION BY legal_entity, bs_type ORDER BY month_start) AS opening_bal,
    COLUMNS('^int_'),
    closing_bal - opening_bal - int_charged + (int_pmt + int_refi + int_chrg_off + int_reschd_adj) AS unexplained,
    closing_bal
FROM months
