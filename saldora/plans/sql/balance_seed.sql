SELECT on_date, account_rk, balance_out,
       round(balance_out * coalesce(reduced_cource, 1)::DECIMAL(14, 8), 8)::DECIMAL(23, 8)
           AS balance_out_rub
FROM ft_balance_f b
LEFT JOIN md_exchange_rate_d r
  ON r.currency_rk = b.currency_rk
 AND on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date - 1, 'infinity')
WHERE on_date = '2017-12-31'
