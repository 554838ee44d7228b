-- uses: balances_with_version
WITH positions AS (
    SELECT on_date, currency_rk,
           sum(if(char_type = 'А', balance_out, -balance_out))::DECIMAL(23, 8) AS net_position,
           sum(if(char_type = 'А', balance_out_rub, -balance_out_rub))::DECIMAL(23, 8) AS book_rub
    FROM balances_with_version WHERE currency_code NOT IN ('643', '810') GROUP BY ALL
)
SELECT p.*, reduced_cource AS rate,
       (round(net_position * reduced_cource, 8) - book_rub)::DECIMAL(23, 8) AS revaluation_rub
FROM positions p
ASOF LEFT JOIN (SELECT * FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL) r
  ON r.currency_rk = p.currency_rk AND data_actual_date <= on_date
