WITH months AS (
    SELECT date_trunc('month', snapshot_dt)::DATE AS month_start, legal_entity, bs_type,
        coalesce(sum(COLUMNS('^(grs_disb_amt|prin_(pmt|bal_adj|refi|chrg_off))$')), 0)::DECIMAL(28, 2),
        coalesce(sum(prin_end_bal) FILTER (snapshot_dt = last_day(snapshot_dt)), 0)::DECIMAL(28, 2) AS closing_bal
    FROM principal_roll JOIN build_loan_dimension USING (loan_id)
    GROUP BY ALL
)
SELECT month_start, legal_entity, bs_type, opening_bal, COLUMNS('^(grs|prin)_'),
    (closing_bal - opening_bal - grs_disb_amt + (prin_pmt + prin_bal_adj + prin_refi + prin_chrg_off))::DECIMAL(28, 2)
        AS unexplained,
    closing_bal
FROM (
    SELECT m.*, coalesce(p.closing_bal, 0) AS opening_bal
    FROM months m LEFT JOIN months p
        ON p.month_start + INTERVAL 1 MONTH = m.month_start AND p.bs_type = m.bs_type
        AND p.legal_entity IS NOT DISTINCT FROM m.legal_entity
)
