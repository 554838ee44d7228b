WITH dated (effective_from_date, kind) AS (
    SELECT effective_from_date, 'deal' FROM rd_deal_info
    UNION ALL SELECT effective_from_date, 'holiday' FROM rd_loan_holiday
    UNION ALL SELECT effective_from_date, 'product' FROM rd_product
    UNION ALL SELECT effective_from_date, 'no deal'
              FROM rd_loan_holiday ANTI JOIN rd_deal_info USING (deal_rk, effective_from_date)
    UNION ALL SELECT effective_from_date, 'no product'
              FROM rd_deal_info ANTI JOIN rd_product USING (product_rk, effective_from_date)
)
SELECT effective_from_date,
       count(*) FILTER (kind = 'deal') AS deal_rows,
       count(*) FILTER (kind = 'holiday') AS holiday_rows,
       count(*) FILTER (kind = 'product') AS product_rows,
       count(*) FILTER (kind = 'no deal') AS holidays_without_deal,
       count(*) FILTER (kind = 'no product') AS deals_without_product
FROM dated
WHERE effective_from_date IS NOT NULL
GROUP BY ALL
