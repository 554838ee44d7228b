-- Each ledger account's latest version.
SELECT ledger_account::VARCHAR AS ledger_account, chapter, section_number, ledger1_account
FROM md_ledger_account_s
QUALIFY start_date = max(start_date) OVER (PARTITION BY ledger_account)
