-- uses: loan_book_by_month_end
SELECT * EXCLUDE (month_end) FROM loan_book_by_month_end WHERE month_end = '2018-03-31'
