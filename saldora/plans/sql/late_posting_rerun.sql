-- uses: turnover_by_run
WITH late AS (
    SELECT oper_date AS on_date, count(*) AS late_postings
    FROM ft_posting_f WHERE loaded_at >= '2018-04-01' GROUP BY ALL
), marts AS (
    SELECT *, run = 'all days' AS rerun FROM turnover_by_run WHERE run LIKE 'all days%'
)
SELECT on_date, late_postings,
       count(*) FILTER (NOT rerun) AS rows_before, count(*) FILTER (rerun) AS rows_after,
       coalesce(sum(credit_amount_rub) FILTER (NOT rerun), 0)::DECIMAL(23, 8) AS credit_rub_before,
       coalesce(sum(credit_amount_rub) FILTER (rerun), 0)::DECIMAL(23, 8) AS credit_rub_after,
       coalesce(sum(debet_amount_rub) FILTER (NOT rerun), 0)::DECIMAL(23, 8) AS debet_rub_before,
       coalesce(sum(debet_amount_rub) FILTER (rerun), 0)::DECIMAL(23, 8) AS debet_rub_after
FROM late LEFT JOIN marts USING (on_date)
GROUP BY ALL
