-- uses: account_turnover_sheet, current_chart
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date,
       chapter, ledger_account, char_type AS characteristic,
       sum(if(domestic, opening_rub, 0))::DECIMAL(23, 8) AS balance_in_rub,
       sum(if(domestic, 0, opening_rub))::DECIMAL(23, 8) AS balance_in_val,
       sum(opening_rub)::DECIMAL(23, 8) AS balance_in_total,
       sum(if(domestic, debet_rub, 0))::DECIMAL(23, 8) AS turn_deb_rub,
       sum(if(domestic, 0, debet_rub))::DECIMAL(23, 8) AS turn_deb_val,
       sum(debet_rub)::DECIMAL(23, 8) AS turn_deb_total,
       sum(if(domestic, credit_rub, 0))::DECIMAL(23, 8) AS turn_cre_rub,
       sum(if(domestic, 0, credit_rub))::DECIMAL(23, 8) AS turn_cre_val,
       sum(credit_rub)::DECIMAL(23, 8) AS turn_cre_total,
       sum(if(domestic, closing_rub, 0))::DECIMAL(23, 8) AS balance_out_rub,
       sum(if(domestic, 0, closing_rub))::DECIMAL(23, 8) AS balance_out_val,
       sum(closing_rub)::DECIMAL(23, 8) AS balance_out_total
FROM (SELECT *, currency_code IN ('643', '810') AS domestic FROM account_turnover_sheet)
JOIN current_chart USING (ledger_account)
GROUP BY chapter, ledger_account, char_type
