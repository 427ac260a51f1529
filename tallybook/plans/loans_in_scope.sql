-- The loans that the mart covers.
FROM loan_account WHERE delinquency_status != 'CANCELED' AND accrual_start_date >= $run_date - INTERVAL 5 YEARS
