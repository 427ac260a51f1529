WITH fees AS (
    SELECT disbursal_id, legal_entity, disbursal_date, disbursed_amt - financed_amt AS fee,
        if(loan_maturity_date_orig > disbursal_date, loan_maturity_date_orig - disbursal_date, 0) AS term,
        (
            SELECT min(snapshot_dt) FROM daily_loan_status ended
            WHERE ended.loan_id = paid.loan_id AND snapshot_dt >= disbursal_date
                AND status IN ('WRITTEN OFF', 'REFINANCED', 'PAID OFF')
        ) AS released_dt
    FROM (SELECT DISTINCT * FROM disbursal_transaction WHERE cleared AND NOT reversed) paid
    JOIN build_loan_dimension USING (loan_id) JOIN loan_maturities USING (loan_id)
    SEMI JOIN loan_day_spine spine ON spine.loan_id = paid.loan_id AND spine.snapshot_dt = disbursal_date
    WHERE disbursed_amt > financed_amt
),
parts AS (
    SELECT legal_entity, fee::DOUBLE / greatest(term, 1) AS part, released_dt,
        disbursal_date + unnest(range(least(term, 1), term + 1))::INT AS part_dt
    FROM fees
),
moves AS (
    SELECT legal_entity, date_trunc('month', day)::DATE AS month, sum(added) AS added, fsum(earned) AS earned,
        fsum(released) AS released
    FROM (
        SELECT legal_entity, disbursal_date AS day, fee AS added, 0 AS earned, 0 AS released FROM fees
        UNION ALL
        SELECT legal_entity, least(part_dt, released_dt), 0, if(part_dt > released_dt, 0, part),
            if(part_dt > released_dt, part, 0)
        FROM parts
    )
    WHERE day < $run_date GROUP BY ALL
),
months AS (
    SELECT legal_entity, unnest(range(min(month), $run_date, INTERVAL 1 MONTH))::DATE AS month_start
    FROM moves GROUP BY legal_entity
)
SELECT months.legal_entity, month_start, sum(if(month = month_start, added, 0))::DECIMAL(28, 2) AS fees_added,
    sum(if(month = month_start, earned, 0)) AS fees_earned, sum(if(month = month_start, released, 0)) AS fees_released,
    sum(added) - fsum(earned + released) AS deferred_bal
FROM months JOIN moves ON months.legal_entity IS NOT DISTINCT FROM moves.legal_entity AND month <= month_start
GROUP BY ALL
