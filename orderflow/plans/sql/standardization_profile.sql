WITH stacked AS (
  SELECT 'order_status' AS column_name, order_status AS raw_value FROM order_events
  UNION ALL SELECT 'event_source', event_source FROM order_events
  UNION ALL SELECT 'promo_code', promo_code FROM order_events
  UNION ALL SELECT 'Country', Country FROM order_events
)
SELECT column_name, raw_value,
       CASE WHEN column_name IN ('order_status', 'event_source') THEN lower(trim(raw_value, ' ')) ELSE trim(raw_value, ' ') END AS standardized_value,
       CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN column_name = 'order_status' THEN coalesce(lower(trim(raw_value, ' ')), '') IN ('cancelled', 'canceled', 'deleted') END AS is_delete_status
FROM stacked
GROUP BY column_name, raw_value
