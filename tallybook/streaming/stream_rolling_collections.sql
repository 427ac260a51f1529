SELECT timezone('UTC', (timezone('UTC', createddate)::DATE - days_back::INT)::TIMESTAMP) AS window_start,
    originating_bank,
    count(*) AS payment_count, count(*) FILTER (reversed) AS reversed_count,
    coalesce(sum(amount) FILTER (reversed IS NOT TRUE), 0)::DECIMAL(28, 2) AS collected_amt
FROM (SELECT *, unnest(range(7)) AS days_back FROM payments_by_bank)
GROUP BY ALL
