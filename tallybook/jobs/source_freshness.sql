WITH stamped(table_name, entered, changed) AS (
    SELECT 'payment_transaction', createddate, modified_ts FROM payment_transaction
    UNION ALL SELECT 'other_transaction', createddate, modified_ts FROM other_transaction
    UNION ALL SELECT 'disbursal_transaction', createddate, NULL FROM disbursal_transaction
    UNION ALL SELECT 'account_history', createddate, NULL FROM account_history
    WHERE field IN ('loan__Charged_Off_Date__c', 'loan__Charged_Off_Principal__c', 'loan__Charged_Off_Interest__c',
        'Bankruptcy_Status__c', 'loan__Interest_Waived__c')
    UNION ALL
    SELECT unnest(['payment_transaction', 'other_transaction', 'disbursal_transaction', 'account_history']), NULL, NULL
),
seconds AS (SELECT table_name, floor(epoch(COLUMNS('entered|changed'))), epoch($run_date) AS cutoff FROM stamped),
marks AS (
    SELECT table_name, cutoff, count(*) FILTER (entered >= cutoff OR changed >= cutoff) AS rows_ahead,
        greatest(max(entered) FILTER (entered < cutoff), max(changed) FILTER (changed < cutoff)) AS mark
    FROM seconds GROUP BY ALL
)
SELECT table_name, to_timestamp(mark) AS mark_ts, (cutoff - mark)::BIGINT AS lag_seconds, rows_ahead FROM marks
