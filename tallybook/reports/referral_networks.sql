WITH RECURSIVE people AS (
    SELECT contact_id, customer_id[:12] AS customer_id,
        ambassador_id[:12] AS ambassador_id FROM contact WHERE customer_id IS NOT NULL
),
referrals AS (SELECT customer_id AS a,
    ambassador_id AS b FROM people WHERE ambassador_id IN (SELECT customer_id FROM people)),
reach AS (
    SELECT customer_id, customer_id AS other FROM people
    UNION
    SELECT customer_id, b FROM reach JOIN (SELECT a, b FROM referrals UNION SELECT b, a FROM referrals) ON a = other
),
lending AS (
    SELECT customer_id, count(*) AS loans, sum(loan_amount) AS lent
    FROM loan_account JOIN loan_application USING (app_id) JOIN people USING (contact_id) GROUP BY ALL
)
SELECT customer_id, network_id, count(*) OVER network AS network_size,
    coalesce(sum(loans) OVER network, 0)::BIGINT AS network_loans,
    coalesce(sum(lent) OVER network, 0)::DECIMAL(28, 2) AS network_loan_amt
FROM (SELECT customer_id, min(other) AS network_id FROM reach GROUP BY ALL) LEFT JOIN lending USING (customer_id)
WINDOW network AS (PARTITION BY network_id)
