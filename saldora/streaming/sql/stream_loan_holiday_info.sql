-- uses: loan_holiday_info
SELECT * FROM loan_holiday_info WHERE effective_from_date IS NOT NULL
