SELECT order_date,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE (epoch_us(ingest_ts) - epoch_us(invoice_timestamp)) / 1e6 > 7 * 24 * 3600) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE epoch_us(ingest_ts) < epoch_us(invoice_timestamp)) AS BIGINT) AS early_events,
       max((epoch_us(ingest_ts) - epoch_us(invoice_timestamp)) / 1e6) / 3600.0 AS max_delay_hours,
       count(*) FILTER (WHERE (epoch_us(ingest_ts) - epoch_us(invoice_timestamp)) / 1e6 > 7 * 24 * 3600) / count(*) AS late_share
FROM changes
WHERE ingest_ts IS NOT NULL
GROUP BY order_date
