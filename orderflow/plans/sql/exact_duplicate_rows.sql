SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       order_status, event_source, ingest_batch_id, timezone('UTC', ingest_ts) AS ingest_ts, promo_code, _rescued_data,
       CAST(count(*) AS BIGINT) AS copies
FROM order_events
GROUP BY ALL
HAVING count(*) >= 2
