SELECT stock_code,
       CAST(count(*) AS BIGINT) AS order_lines,
       CAST(count(DISTINCT product_description) AS BIGINT) AS descriptions_count,
       min(unit_price) FILTER (WHERE NOT isnan(unit_price)) AS min_unit_price,
       max(unit_price) FILTER (WHERE NOT isnan(unit_price)) AS max_unit_price,
       CAST(count(DISTINCT unit_price) FILTER (WHERE NOT isnan(unit_price)) AS BIGINT) AS price_count,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM changes
WHERE cdc_operation = 'UPSERT'
GROUP BY stock_code
