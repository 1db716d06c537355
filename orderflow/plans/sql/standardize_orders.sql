SELECT invoice_no, stock_code, product_description, quantity, invoice_date_raw, unit_price, customer_id,
       country, order_status, event_source, ingest_batch_id, ingest_ts, promo_code, rescued_data,
       invoice_timestamp, order_date, has_rescued_data, is_return, line_amount
FROM clean
