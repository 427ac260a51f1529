WITH loans AS (
    SELECT loan_id,
        last(new_amount ORDER BY createddate, history_id) FILTER (field = 'loan__Charged_Off_Principal__c')
            AS prin_charge_off,
        last(new_amount ORDER BY createddate, history_id) FILTER (field = 'loan__Charged_Off_Interest__c')
            AS int_charge_off,
        coalesce(list(1) FILTER (field = 'Bankruptcy_Status__c' AND newvalue = 'Filed'), [0]) AS filings
    FROM typed_history GROUP BY ALL
)
SELECT loan_id, new_date AS charge_off_date, prin_charge_off, int_charge_off, unnest(filings) AS bankruptcy_flag
FROM typed_history JOIN loans USING (loan_id)
WHERE field = 'loan__Charged_Off_Date__c' AND new_date IS NOT NULL
