SELECT r.rejection_reason,
       CAST(count(c.rejection_reason) AS BIGINT) AS rejected_rows,
       CASE WHEN (SELECT count(*) FROM clean) > 0
            THEN count(c.rejection_reason) / (SELECT count(*) FROM clean) END AS share_of_rows
FROM (VALUES ('rescued_data_present'), ('missing_invoice_no'), ('missing_stock_code'), ('invalid_description'),
             ('invalid_invoice_timestamp'), ('invalid_quantity'), ('invalid_unit_price')) AS r(rejection_reason)
LEFT JOIN classified c ON c.rejection_reason = r.rejection_reason
GROUP BY r.rejection_reason
