WITH deletes AS (
  SELECT order_line_key,
         max((cdc_sequence_ts, cdc_sequence_batch_id)) FILTER (WHERE cdc_operation = 'DELETE') AS last_delete,
         max((cdc_sequence_ts, cdc_sequence_batch_id)) FILTER (WHERE cdc_operation = 'UPSERT') AS last_upsert
  FROM changes
  GROUP BY order_line_key
)
SELECT c.order_line_key,
       CAST(count(*) AS BIGINT) AS stale_upserts,
       struct_extract(any_value(d.last_delete), 1) AS last_delete_ts,
       struct_extract(any_value(d.last_delete), 2) AS last_delete_batch_id,
       any_value(coalesce(d.last_upsert > d.last_delete, false)) AS live
FROM changes c
JOIN deletes d ON c.order_line_key = d.order_line_key
WHERE c.cdc_operation = 'UPSERT' AND d.last_delete IS NOT NULL
  AND (c.cdc_sequence_ts, c.cdc_sequence_batch_id) <= d.last_delete
GROUP BY c.order_line_key
