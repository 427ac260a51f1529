-- The change log with each value read as a number, an amount and a date; null where it is none.
SELECT *,
    timezone('UTC', createddate)::DATE AS utc_day,
    if(regexp_full_match(old_text, '-?[0-9]{1,12}(\.[0-9]+)?'), try_cast(old_text AS DOUBLE), NULL) AS old_number,
    if(regexp_full_match(new_text, '-?[0-9]{1,12}(\.[0-9]+)?'), try_cast(new_text AS DOUBLE), NULL) AS new_number,
    if(new_number IS NOT NULL, try_cast(new_text AS DECIMAL(18, 2)), NULL) AS new_amount,
    if(regexp_full_match(new_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND new_text >= '0001', try_cast(new_text AS DATE),
        NULL)
        AS new_date
FROM (SELECT *, trim(oldvalue, ' ') AS old_text, trim(newvalue, ' ') AS new_text FROM account_history)
