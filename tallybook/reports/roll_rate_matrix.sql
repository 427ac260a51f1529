SELECT b.month_end, a.aging_bucket AS from_bucket, b.aging_bucket AS to_bucket, count(*) AS loan_count,
    sum(a.balance)::DECIMAL(28, 2) AS from_balance,
    count(*) / sum(count(*)) OVER (PARTITION BY b.month_end, a.aging_bucket) AS roll_rate
FROM aged_month_ends a JOIN aged_month_ends b ON b.loan_id = a.loan_id AND b.month_end = last_day(a.month_end + 1)
WHERE a.status IN ('ACTIVE', 'PAST DUE')
GROUP BY b.month_end, a.aging_bucket, b.aging_bucket
