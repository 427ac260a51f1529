SELECT month_end, aging_bucket, count(*) AS loan_count, sum(balance)::DECIMAL(28, 2) AS prin_end_bal,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end) AS loan_share
FROM aged_month_ends
GROUP BY month_end, aging_bucket
