SELECT disbursal_id, loan_id, disbursal_date AS loan_transaction_date, disbursed_amt AS grs_disb_amt,
    financed_amt AS net_disb_amt
FROM disbursal_transaction
WHERE cleared AND NOT reversed
