SELECT deal_rk, h.effective_from_date, h.effective_to_date, agreement_rk, client_rk, department_rk,
       product_rk, product_name, deal_type_cd, deal_start_date, deal_name, deal_num AS deal_number,
       deal_sum, COLUMNS('^loan_holiday_')
FROM rd_deal_info
LEFT JOIN rd_product USING (product_rk, effective_from_date)
LEFT JOIN rd_loan_holiday h USING (deal_rk, effective_from_date)
