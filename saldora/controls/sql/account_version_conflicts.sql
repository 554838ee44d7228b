WITH versions AS (
    SELECT v.account_rk, v.data_actual_date, v.data_actual_end_date AS last_day, (
        SELECT max(e.data_actual_end_date) FROM md_account_d e
        WHERE e.account_rk = v.account_rk AND e.data_actual_date < v.data_actual_date
          AND e.data_actual_date <= e.data_actual_end_date
    ) AS covered
    FROM md_account_d v
)
SELECT account_rk, data_actual_date,
       CASE WHEN last_day < data_actual_date THEN 'reversed'
            WHEN data_actual_date <= covered THEN 'overlap'
            WHEN data_actual_date > covered + 1 THEN 'gap' END AS problem,
       CASE problem WHEN 'overlap' THEN least(last_day, covered) - data_actual_date + 1
                    WHEN 'gap' THEN data_actual_date - covered - 1 END::INTEGER AS day_count
FROM versions
WHERE problem IS NOT NULL
