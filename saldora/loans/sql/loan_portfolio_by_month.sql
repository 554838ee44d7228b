-- uses: loan_book_by_month_end
SELECT month_end, product_rk, product_name, count(*) AS deals,
       count(DISTINCT client_rk) AS client_count,
       coalesce(sum(deal_sum), 0)::DECIMAL(23, 8) AS total_sum,
       count(*) FILTER (on_holiday) AS holiday_deals,
       coalesce(sum(deal_sum) FILTER (on_holiday), 0)::DECIMAL(23, 8) AS holiday_sum
FROM loan_book_by_month_end
GROUP BY ALL
