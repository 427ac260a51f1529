SELECT loan_id, coalesce(sum(grs_disb_amt), 0)::DECIMAL(28, 2) AS disbursed_amt,
    coalesce(sum(principal), 0)::DECIMAL(28, 2) AS repaid_amt,
    (disbursed_amt - repaid_amt)::DECIMAL(28, 2) AS net_principal, count(*) AS movement_count
FROM (
    FROM cleared_disbursals
    UNION BY NAME
    SELECT payment_id, loan_id, principal FROM payment_transaction WHERE NOT recovery AND reversed IS NOT TRUE
)
WHERE loan_id IS NOT NULL
GROUP BY loan_id
