SELECT rule_name, violations, checked_rows FROM (
  SELECT 'order_date_present' AS rule_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS checked_rows FROM clean
  UNION ALL
  SELECT 'unit_price_non_negative', CAST(count(*) FILTER (WHERE NOT coalesce(unit_price >= 0, false)) AS BIGINT), CAST(count(*) AS BIGINT) FROM clean
  UNION ALL
  SELECT 'quantity_non_zero', CAST(count(*) FILTER (WHERE NOT coalesce(quantity <> 0, false)) AS BIGINT), CAST(count(*) AS BIGINT) FROM clean
  UNION ALL
  SELECT 'country_present', CAST(count(*) FILTER (WHERE country IS NULL OR trim(country, ' ') = '') AS BIGINT), CAST(count(*) AS BIGINT) FROM clean
)
