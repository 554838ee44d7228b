SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS postings,
       count(*) FILTER (loaded_at::DATE - oper_date >= 2) AS late_postings,
       count(*) FILTER (credit_amount IS NULL OR debet_amount IS NULL) AS incomplete_postings,
       min(oper_date) AS oldest_oper_date
FROM ft_posting_f
GROUP BY ALL
