WITH final AS (
  SELECT DISTINCT invoice_no, stock_code, customer_id, invoice_timestamp, quantity, unit_price, order_status, event_source,
         promo_code, is_return
  FROM classified
  WHERE rejection_reason IS NULL
)
SELECT sha256(concat_ws('||', coalesce(invoice_no, ''), coalesce(stock_code, ''), coalesce(CAST(customer_id AS VARCHAR), ''))) AS order_line_key,
       min(invoice_no) AS invoice_no, min(stock_code) AS stock_code, min(customer_id) AS customer_id,
       CAST(count(*) AS BIGINT) AS final_rows,
       CAST(count(DISTINCT quantity) AS BIGINT) AS distinct_quantities,
       bool_or(coalesce(order_status, '') IN ('cancelled', 'canceled', 'deleted') OR coalesce(is_return, false)) AS has_delete
FROM final
GROUP BY 1
HAVING count(*) >= 2
