WITH edits AS (
    SELECT *, epoch_us(createddate) - lag(epoch_us(createddate)) OVER (PARTITION BY loan_id ORDER BY createddate)
        AS pause
    FROM (SELECT DISTINCT history_id, loan_id, field, createddate FROM account_history)
)
SELECT loan_id, min(createddate) AS first_edit, max(createddate) AS last_edit, count(*) AS edit_count,
    count(*) FILTER (field = 'loan__Interest_Rate__c') AS rate_edit_count
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY loan_id ORDER BY createddate) AS session
FROM edits)
GROUP BY loan_id, session
