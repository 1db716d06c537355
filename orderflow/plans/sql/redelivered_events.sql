SELECT invoice_no, stock_code, customer_id, invoice_timestamp, quantity, unit_price, order_status, event_source, promo_code,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT ingest_batch_id) AS BIGINT) AS distinct_batches,
       min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts
FROM classified
WHERE rejection_reason IS NULL
GROUP BY ALL
HAVING count(*) >= 2
