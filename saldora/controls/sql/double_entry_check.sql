-- uses: postings_in_roubles
SELECT oper_date, count(*) AS postings, count(*) - count(gap) AS unchecked,
       coalesce(sum(credit_amount_rub) FILTER (gap IS NOT NULL), 0)::DECIMAL(23, 8) AS credit_rub,
       coalesce(sum(debet_amount_rub) FILTER (gap IS NOT NULL), 0)::DECIMAL(23, 8) AS debet_rub,
       count(*) FILTER (gap > 1) AS unbalanced,
       coalesce(max(gap), 0)::DECIMAL(23, 8) AS largest_difference
FROM (SELECT *, abs(credit_amount_rub - debet_amount_rub) AS gap FROM postings_in_roubles)
GROUP BY oper_date
