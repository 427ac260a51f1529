WITH remaining AS (
    FROM net_rate_changes ANTI JOIN (FROM permanent_rate_changes WHERE chng_dt_adj IS NOT NULL) USING (loan_id, chng_dt)
),
paired AS (
    SELECT *,
        (loan_id, trans_number + 1, prev_int_rate) IN (SELECT loan_id, trans_number, curr_int_rate FROM remaining)
            AS undone,
        (loan_id, trans_number - 1, curr_int_rate) IN (SELECT loan_id, trans_number, prev_int_rate FROM remaining)
            AS undoes
    FROM remaining
)
SELECT loan_id, chng_dt, prev_int_rate, curr_int_rate, (undone OR undoes)::INT AS temp_rate_chng_flag,
    if(undone OR undoes, chng_dt + undone::INT, (
        SELECT max(t.loan_transaction_date) + 1 FROM build_loan_transactions t
        WHERE t.loan_id = paired.loan_id AND t.revs_flag = 0 AND t.loan_transaction_date <= paired.chng_dt
    )) AS start_dt
FROM paired
