WITH spells AS (
    SELECT loan_id, min(snapshot_dt) AS start_dt, max(snapshot_dt) AS end_dt, count(*) AS day_count,
        max(dpd) AS max_dpd,
        first(prin_end_bal ORDER BY snapshot_dt) AS start_balance
    FROM (
        SELECT *, snapshot_dt - (row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_dt))::INT AS spell
        FROM daily_positions WHERE status = 'PAST DUE'
    )
    GROUP BY loan_id, spell
)
SELECT s.loan_id, (row_number() OVER (PARTITION BY s.loan_id ORDER BY start_dt))::INT AS episode_number,
    s.* EXCLUDE (loan_id),
    coalesce(replace(d.status, 'ACTIVE', 'CURED'), 'OPEN') AS outcome
FROM spells s LEFT JOIN daily_loan_status d ON d.loan_id = s.loan_id AND d.snapshot_dt = s.end_dt + 1
