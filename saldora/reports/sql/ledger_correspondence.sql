-- uses: postings_in_roubles
WITH flows AS (
    SELECT date_trunc('month', oper_date)::DATE AS month_start,
           coalesce(debet_ledger, '-1') AS debet_ledger,
           coalesce(credit_ledger, '-1') AS credit_ledger,
           count(*) AS postings, coalesce(sum(debet_amount_rub), 0)::DECIMAL(23, 8) AS amount_rub
    FROM postings_in_roubles GROUP BY ALL
)
SELECT f.*, (f.amount_rub - coalesce(back.amount_rub, 0))::DECIMAL(23, 8) AS net_rub
FROM flows f
LEFT JOIN flows back
  ON back.month_start = f.month_start
 AND back.debet_ledger = f.credit_ledger AND back.credit_ledger = f.debet_ledger
