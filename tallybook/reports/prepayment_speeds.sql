WITH scheduled AS (
    SELECT loan_id, last_day(end_dt) AS month_end, sum(prin_due) AS due FROM contractual_amortization GROUP BY ALL
),
repaid AS (
    SELECT loan_id, last_day(snapshot_dt) AS month_end, sum(coalesce(prin_pmt, 0) + coalesce(prin_refi, 0)) AS paid
    FROM principal_roll GROUP BY ALL
),
pairs AS (
    SELECT b.loan_id, b.month_end, a.balance AS opening
    FROM aged_month_ends a JOIN aged_month_ends b ON b.loan_id = a.loan_id AND b.month_end = last_day(a.month_end + 1)
    WHERE a.status IN ('ACTIVE', 'PAST DUE') AND a.balance > 0 AND a.loan_id IN (SELECT loan_id FROM scheduled)
),
amounts AS (
    SELECT *, least(coalesce(due, 0), opening) AS expected, greatest(least(paid, opening) - expected, 0) AS ahead
    FROM pairs JOIN repaid USING (loan_id, month_end) LEFT JOIN scheduled USING (loan_id, month_end)
)
SELECT month_end, app_risk_segment, count(*) AS loan_count, sum(opening)::DECIMAL(28, 2) AS opening_bal,
    sum(expected)::DECIMAL(28, 2) AS scheduled_prin, sum(ahead)::DECIMAL(28, 2) AS prepaid_prin,
    prepaid_prin::DOUBLE / nullif(opening_bal - scheduled_prin, 0)::DOUBLE AS monthly_rate,
    1 - pow(1 - monthly_rate, 12) AS annual_rate
FROM amounts JOIN loan_risk_bands USING (loan_id)
GROUP BY month_end, app_risk_segment
