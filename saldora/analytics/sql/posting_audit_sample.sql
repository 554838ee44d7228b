-- uses: postings_in_roubles
WITH population AS (
    SELECT oper_date, debet_account_rk, credit_account_rk, debet_amount_rub,
           (debet_amount_rub * 100000000)::HUGEINT AS units
    FROM postings_in_roubles WHERE debet_amount_rub > 0
), laid_out AS (
    SELECT *, sum(units) OVER () AS overall, sum(units) OVER (
        ORDER BY oper_date, debet_account_rk, credit_account_rk, units ROWS UNBOUNDED PRECEDING
    ) AS so_far
    FROM population
)
SELECT oper_date, debet_account_rk, credit_account_rk, debet_amount_rub,
       (1000 * so_far // overall - 1000 * (so_far - units) // overall)::INTEGER AS hits
FROM laid_out
WHERE hits > 0
