-- uses: f101_report
SELECT true AS is_header,
       'from_date;to_date;chapter;ledger_account;characteristic;'
           || 'balance_in_rub;balance_in_val;balance_in_total;'
           || 'turn_deb_rub;turn_deb_val;turn_deb_total;'
           || 'turn_cre_rub;turn_cre_val;turn_cre_total;'
           || 'balance_out_rub;balance_out_val;balance_out_total' AS csv_line
UNION ALL
SELECT false, array_to_string(
    [from_date::VARCHAR, to_date::VARCHAR]
    || [if(regexp_matches(t, '[;"\r\n]'), '"' || replace(t, '"', '""') || '"', coalesce(t, ''))
        FOR t IN [chapter, ledger_account, characteristic]]
    || [coalesce(rtrim(rtrim(amount::VARCHAR, '0'), '.'), '') FOR amount IN amounts],
    ';')
FROM (SELECT *, [*COLUMNS('^(balance|turn)_')] AS amounts FROM f101_report)
