WITH cells AS (
    SELECT 'ft_posting_f' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ft_posting_f)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ft_balance_f' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ft_balance_f)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'md_account_d' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM md_account_d)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count, count(cell) AS distinct_count,
       max(if(cell IS NULL, 0, n)) AS top_count
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
