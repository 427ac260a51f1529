FROM {build_loan_transactions as of 2024-06-01}
