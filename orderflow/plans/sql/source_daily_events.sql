SELECT order_date, event_source,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE cdc_operation = 'UPSERT') AS BIGINT) AS upsert_events,
       CAST(count(*) FILTER (WHERE cdc_operation = 'DELETE') AS BIGINT) AS delete_events,
       CAST(count(DISTINCT order_line_key) AS BIGINT) AS distinct_keys
FROM changes
GROUP BY ALL
