-- Each payment once, with its amount and the bank behind its loan.
SELECT DISTINCT p.*, coalesce(principal, 0)::DECIMAL(28, 2) + coalesce(interest, 0) AS amount, originating_bank
FROM payment_transaction p LEFT JOIN loan_profiles USING (loan_id)
