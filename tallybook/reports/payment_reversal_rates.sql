SELECT date_trunc('month', transaction_date)::DATE AS month_start, originating_bank, count(*) AS payment_count,
    count(delay) AS reversed_count, count(delay) / count(*) AS reversal_rate,
    coalesce(sum(amount) FILTER (reversed), 0)::DECIMAL(28, 2) AS reversed_amt, median(delay) AS median_lag,
    max(delay)::INT AS max_lag
FROM (SELECT *, if(reversed, timezone('UTC', modified_ts)::DATE - transaction_date, NULL) AS delay
FROM payments_by_bank)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
