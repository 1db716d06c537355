WITH per_key AS (
  SELECT order_line_key,
         min(invoice_no) AS invoice_no, min(stock_code) AS stock_code, min(customer_id) AS customer_id,
         max((cdc_sequence_ts, cdc_sequence_batch_id)) FILTER (WHERE cdc_operation = 'DELETE') AS last_delete,
         max((cdc_sequence_ts, cdc_sequence_batch_id)) FILTER (WHERE cdc_operation = 'UPSERT') AS last_upsert,
         CAST(count(*) FILTER (WHERE cdc_operation = 'DELETE') AS BIGINT) AS delete_events,
         CAST(count(*) FILTER (WHERE cdc_operation = 'UPSERT') AS BIGINT) AS upsert_events
  FROM changes
  GROUP BY order_line_key
)
SELECT order_line_key, invoice_no, stock_code, customer_id,
       struct_extract(last_delete, 1) AS last_delete_ts, struct_extract(last_delete, 2) AS last_delete_batch_id,
       delete_events, upsert_events
FROM per_key
WHERE delete_events > 0 AND NOT coalesce(last_upsert > last_delete, false)
