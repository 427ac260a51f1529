FROM snapshot_loan_account QUALIFY rank() OVER (ORDER BY snapshot_dt DESC) = 1
