WITH feeds(table_name, id, loan_id, day, amount) AS (
    SELECT 'payment_transaction', payment_id, loan_id, transaction_date, principal FROM payment_transaction
    UNION ALL SELECT 'other_transaction', txn_id, loan_id, txn_date, txn_amt FROM other_transaction
    UNION ALL SELECT 'disbursal_transaction', disbursal_id, loan_id, disbursal_date,
        disbursed_amt FROM disbursal_transaction
    UNION ALL SELECT 'repayment_schedule', schedule_id, loan_id, due_date, total_installment FROM repayment_schedule
),
counted AS (
    SELECT table_name, count(id) AS total_rows,
        count(id) - count(feeds.loan_id) AS null_loan, count(feeds.loan_id) - count(loan_name) AS unknown_loan,
        count(id) - count(day) AS null_date, count(day) - count(calendar_date) AS date_off_calendar,
        count(id) FILTER (amount < 0) AS negative_amount, count(id) - count(DISTINCT id) AS "repeat"
    FROM (VALUES ('payment_transaction'), ('other_transaction'), ('disbursal_transaction'),
        ('repayment_schedule')) names(table_name)
    LEFT JOIN feeds USING (table_name)
    LEFT JOIN loan_account USING (loan_id)
    LEFT JOIN calendar ON calendar_date = day
    GROUP BY ALL
)
SELECT table_name, check_name, total_rows, bad_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE bad_rows)
