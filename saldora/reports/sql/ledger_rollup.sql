-- uses: account_turnover_sheet, current_chart
SELECT (4 - grouping(chapter) - grouping(section_number) - grouping(ledger1_account)
          - grouping(ledger_account))::INTEGER AS depth,
       char_type, chapter, section_number, ledger1_account, ledger_account, count(*) AS accounts,
       sum(opening_rub)::DECIMAL(23, 8) AS opening_rub,
       sum(debet_rub)::DECIMAL(23, 8) AS debet_rub,
       sum(credit_rub)::DECIMAL(23, 8) AS credit_rub,
       sum(closing_rub)::DECIMAL(23, 8) AS closing_rub
FROM account_turnover_sheet JOIN current_chart USING (ledger_account)
GROUP BY char_type, ROLLUP (chapter, section_number, ledger1_account, ledger_account)
