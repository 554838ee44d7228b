WITH accounts AS (
    SELECT currency_cd,
           (SELECT count(*) FROM rd_account_balance b WHERE b.account_rk = a.account_rk) AS balances,
           (SELECT list(currency_name) FROM dict_currency d WHERE d.currency_cd = a.currency_cd)
               AS names
    FROM rd_account a
)
SELECT currency_cd,
       CASE WHEN names IS NULL AND length(currency_cd) < 3
                 AND lpad(currency_cd, 3, '0') IN (SELECT currency_cd FROM dict_currency)
                THEN 'lost_zeros'
            WHEN names IS NULL THEN 'missing'
            WHEN len(names) > 1 THEN 'several_versions'
            WHEN names[1] IS NULL THEN 'unnamed' END AS problem,
       count(*) AS account_rows, sum(balances)::BIGINT AS balance_rows
FROM accounts
GROUP BY 1, 2
HAVING problem IS NOT NULL
