WITH layers AS (
  SELECT 'bronze' AS source_layer, CAST(count(*) AS BIGINT) AS row_count,
         CAST(sum(CASE WHEN _rescued_data IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS rescued_row_count,
         ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country',
          'order_status', 'event_source', 'ingest_batch_id', 'ingest_ts', 'promo_code', '_rescued_data'] AS cols
  FROM order_events
  UNION ALL
  SELECT 'silver_clean', CAST(count(*) AS BIGINT),
         CAST(sum(CASE WHEN has_rescued_data THEN 1 ELSE 0 END) AS BIGINT),
         ['invoice_no', 'stock_code', 'product_description', 'quantity', 'invoice_date_raw', 'unit_price', 'customer_id',
          'country', 'order_status', 'event_source', 'ingest_batch_id', 'ingest_ts', 'promo_code', 'rescued_data',
          'invoice_timestamp', 'order_date', 'has_rescued_data', 'is_return', 'line_amount']
  FROM clean
)
SELECT source_layer, row_count, rescued_row_count, unnest(cols) AS column_name FROM layers
