-- The average is divided in whole units of the eighth place, because DuckDB divides in floats.
-- uses: balances_with_version
WITH days AS (
    SELECT on_date, left(account_number, 5) AS ledger_account, char_type, count(*) AS accounts,
           sum(balance_out_rub)::DECIMAL(23, 8) AS balance_rub
    FROM balances_with_version GROUP BY ALL
), running AS (
    SELECT *, (sum(balance_rub) OVER (PARTITION BY ledger_account, char_type ORDER BY on_date)
               * 100000000)::HUGEINT AS units
    FROM days
)
SELECT * EXCLUDE (units),
       ((sign(units) * ((2 * abs(units) + day(on_date)) // (2 * day(on_date))))::DECIMAL(28, 0)
           * 0.00000001)::DECIMAL(23, 8) AS average_balance_rub
FROM running
