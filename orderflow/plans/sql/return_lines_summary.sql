SELECT order_date, country,
       CAST(count(*) AS BIGINT) AS return_lines,
       CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS c_invoice_lines,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(round(-sum(CAST(CAST(line_amount AS VARCHAR) AS DECIMAL(38, 8)))
                  FILTER (WHERE quantity < 0 AND NOT isnan(line_amount) AND NOT isinf(line_amount)), 2) AS DOUBLE) AS returned_amount
FROM changes
WHERE is_return
GROUP BY ALL
