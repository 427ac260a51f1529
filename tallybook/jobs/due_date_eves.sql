SELECT loan_id, due_date - 1 AS exp_pmt_dt FROM repayment_schedule
