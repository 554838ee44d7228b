SELECT *, deal_rk IS NOT NULL AND effective_from_date IS NOT NULL
          AND count(*) OVER (PARTITION BY deal_rk, effective_from_date) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM rd_deal_info GROUP BY ALL)
