WITH buckets AS (
    SELECT if(dpd <= 1, 'ACTIVE', ['1-30', '31-60', '61-90', '91+'][least((dpd + 29) // 30, 4)]) AS aging_bucket,
        count(*) AS loan_count, sum(p.prin_end_bal)::DECIMAL(28, 2) AS prin_end_bal
    FROM daily_positions p
    WHERE snapshot_dt = $run_date - 1 AND status IN ('ACTIVE', 'PAST DUE') AND p.prin_end_bal > 0
    GROUP BY ALL
)
SELECT buckets.*, p_written_off, prin_end_bal * p_written_off AS allowance
FROM buckets LEFT JOIN lifetime_outcome_odds ON from_bucket = aging_bucket AND months_ahead = 60
