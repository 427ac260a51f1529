SELECT loan_id, count(*) AS extra_rows, coalesce(sum(prin_charge_off), 0)::DECIMAL(28, 2) AS prin_overstated,
    coalesce(sum(int_charge_off), 0)::DECIMAL(28, 2) AS int_overstated
FROM (FROM log_charge_offs QUALIFY row_number() OVER (PARTITION BY loan_id) > 1)
ANTI JOIN (FROM kept_other_transactions WHERE greatest(prin_chrg_off, int_chrg_off) > 0) USING (loan_id)
GROUP BY loan_id
