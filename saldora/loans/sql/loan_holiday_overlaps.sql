SELECT deal_rk, greatest(d.effective_from_date, h.effective_from_date) AS from_date,
       least(coalesce(d.effective_to_date, '2999-12-31'),
             coalesce(h.effective_to_date, '2999-12-31')) AS to_date,
       deal_sum, product_rk,
       loan_holiday_type_cd, loan_holiday_start_date, loan_holiday_finish_date,
       d.effective_from_date = h.effective_from_date AS same_start
FROM (SELECT DISTINCT * FROM rd_deal_info) d
JOIN (SELECT DISTINCT * FROM rd_loan_holiday) h USING (deal_rk)
WHERE same_start IS NOT NULL AND from_date <= to_date
