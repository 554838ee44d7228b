WITH unmatched (source_column, missing_key) AS (
    SELECT 'ft_posting_f.credit_account_rk', c.credit_account_rk
    FROM ft_posting_f c ANTI JOIN md_account_d p ON p.account_rk = c.credit_account_rk
    UNION ALL
    SELECT 'ft_posting_f.debet_account_rk', c.debet_account_rk
    FROM ft_posting_f c ANTI JOIN md_account_d p ON p.account_rk = c.debet_account_rk
    UNION ALL
    SELECT 'ft_balance_f.account_rk', c.account_rk
    FROM ft_balance_f c ANTI JOIN md_account_d p ON p.account_rk = c.account_rk
    UNION ALL
    SELECT 'rd_account_balance.account_rk', c.account_rk
    FROM rd_account_balance c ANTI JOIN rd_account p ON p.account_rk = c.account_rk
    UNION ALL
    SELECT 'rd_loan_holiday.deal_rk', c.deal_rk
    FROM rd_loan_holiday c ANTI JOIN rd_deal_info p ON p.deal_rk = c.deal_rk
    UNION ALL
    SELECT 'rd_deal_info.product_rk', c.product_rk
    FROM rd_deal_info c ANTI JOIN rd_product p ON p.product_rk = c.product_rk
)
SELECT *, count(*) AS row_count FROM unmatched WHERE missing_key IS NOT NULL GROUP BY ALL
