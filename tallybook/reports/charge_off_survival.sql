WITH exits AS (
    SELECT app_risk_segment, (snapshot_dt - first_dt)::INT AS duration_days, status = 'WRITTEN OFF' AS is_loss
    FROM daily_loan_status JOIN rolled_loans USING (loan_id) JOIN loan_risk_bands USING (loan_id)
    WHERE status NOT IN ('ACTIVE', 'PAST DUE') OR snapshot_dt = last_dt
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_dt) = 1
),
steps AS (
    SELECT app_risk_segment, duration_days,
        (SELECT count(*) FROM exits e WHERE e.app_risk_segment = l.app_risk_segment
            AND e.duration_days >= l.duration_days) AS at_risk,
        losses
    FROM (SELECT app_risk_segment, duration_days, count(*) AS losses FROM exits WHERE is_loss GROUP BY ALL) l
)
SELECT *, product(1 - losses / at_risk) OVER (PARTITION BY app_risk_segment ORDER BY duration_days) AS survival
FROM steps
