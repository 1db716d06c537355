SELECT order_date,
       CASE WHEN order_status IN ('cancelled', 'canceled') THEN 'cancelled'
            WHEN order_status = 'deleted' THEN 'deleted' ELSE 'return' END AS cause,
       CAST(count(*) AS BIGINT) AS delete_events,
       CAST(count(DISTINCT order_line_key) AS BIGINT) AS distinct_keys
FROM changes
WHERE cdc_operation = 'DELETE'
GROUP BY ALL
