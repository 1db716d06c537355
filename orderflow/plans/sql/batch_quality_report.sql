SELECT ingest_batch_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rescued_data IS NOT NULL) AS BIGINT) AS rescued_rows,
       CAST(count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS BIGINT) AS rejected_rows,
       CAST(count(*) FILTER (WHERE rejection_reason IS NULL AND NOT (coalesce(order_status, '') IN ('cancelled', 'canceled', 'deleted') OR coalesce(is_return, false))) AS BIGINT) AS upsert_rows,
       CAST(count(*) FILTER (WHERE rejection_reason IS NULL AND (coalesce(order_status, '') IN ('cancelled', 'canceled', 'deleted') OR coalesce(is_return, false))) AS BIGINT) AS delete_rows,
       min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts
FROM classified
GROUP BY ingest_batch_id
