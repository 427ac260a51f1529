WITH loan_months AS (
    SELECT loan_id, prin_plug, date_trunc('month', event_dt)::DATE AS cohort,
        datediff('month', event_dt, snapshot_dt)::INT AS months_since,
        sum(prin_recovery_pmt + int_recovery_pmt) AS recovered
    FROM end_of_life_plugs JOIN daily_running_totals USING (loan_id)
    WHERE event_type = 'CHARGE OFF' AND prin_plug > 0 AND snapshot_dt >= event_dt
    GROUP BY ALL
)
SELECT cohort, months_since, count(*) AS loan_count, sum(prin_plug)::DECIMAL(28, 2) AS charged_off_amt,
    sum(recovered)::DECIMAL(28, 2) AS recovered_amt,
    (sum(sum(recovered)) OVER (PARTITION BY cohort ORDER BY months_since))::DECIMAL(28, 2) AS cumm_recovered,
    cumm_recovered / charged_off_amt AS recovery_rate
FROM loan_months
GROUP BY cohort, months_since
