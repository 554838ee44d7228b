WITH latest AS (
    SELECT * FROM rd_loan_holiday
    WHERE deal_rk IS NOT NULL AND loan_holiday_start_date IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY deal_rk, loan_holiday_start_date ORDER BY effective_from_date DESC NULLS LAST
    ) = 1
), holidays AS (
    SELECT deal_rk, loan_holiday_start_date AS began, max(loan_holiday_type_cd) AS kind,
           max(loan_holiday_fact_finish_date) AS ended,
           max(loan_holiday_last_possible_date) AS deadline,
           bool_or(loan_holiday_finish_flg) AS by_borrower
    FROM latest GROUP BY ALL
)
SELECT date_trunc('month', began)::DATE AS start_month, kind AS loan_holiday_type_cd,
       count(*) AS holidays, count(*) - count(ended) AS still_open,
       count(*) FILTER (by_borrower) AS ended_by_borrower,
       count(*) FILTER (ended > deadline) AS past_limit, avg(ended - began) AS mean_days
FROM holidays
GROUP BY ALL
