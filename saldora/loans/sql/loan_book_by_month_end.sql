-- The deals in force at each month end from January 2016 through March 2018.
WITH days AS (
    SELECT last_day(unnest(generate_series(DATE '2016-01-01', DATE '2018-03-01', INTERVAL 1 MONTH)))
               AS month_end
), deals AS (
    SELECT month_end, deal_rk, effective_from_date, deal_sum, product_rk, department_rk, client_rk
    FROM days JOIN rd_deal_info
      ON month_end BETWEEN effective_from_date AND coalesce(effective_to_date, 'infinity')
    WHERE deal_rk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_end, deal_rk
        ORDER BY effective_from_date DESC, deal_sum DESC, product_rk DESC,
                 department_rk DESC, client_rk DESC
    ) = 1
), products AS (
    SELECT month_end, product_rk, product_name
    FROM days JOIN rd_product
      ON month_end BETWEEN effective_from_date AND coalesce(effective_to_date, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY month_end, product_rk ORDER BY effective_from_date DESC, product_name DESC
    ) = 1
)
SELECT d.*, product_name, EXISTS (
    SELECT 1 FROM rd_loan_holiday h
    WHERE h.deal_rk = d.deal_rk
      AND d.month_end BETWEEN h.effective_from_date AND coalesce(h.effective_to_date, 'infinity')
      AND d.month_end BETWEEN loan_holiday_start_date
          AND coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date, 'infinity')
) AS on_holiday
FROM deals d LEFT JOIN products USING (month_end, product_rk)
