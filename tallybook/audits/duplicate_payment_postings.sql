SELECT payment_id, lag(payment_id) OVER w AS earlier_payment_id, loan_id, transaction_date, principal, interest,
    (transaction_date - lag(transaction_date) OVER w)::INT AS days_apart
FROM (SELECT DISTINCT * FROM payment_transaction)
WHERE loan_id IS NOT NULL AND transaction_date IS NOT NULL AND reversed IS NOT TRUE
WINDOW w AS (PARTITION BY loan_id, principal, interest ORDER BY transaction_date, payment_id)
QUALIFY days_apart <= 2
