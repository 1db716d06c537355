SELECT InvoiceDate AS invoice_date_raw,
       CAST(count(*) AS BIGINT) AS rows,
       min(InvoiceNo) AS example_invoice_no
FROM order_events
WHERE InvoiceDate IS NOT NULL
  AND NOT (regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           AND try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL)
GROUP BY InvoiceDate
