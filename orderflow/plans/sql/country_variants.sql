WITH per_text AS (
  SELECT lower(trim(country, ' ')) AS country_group, country, CAST(count(*) AS BIGINT) AS rows
  FROM clean
  WHERE country IS NOT NULL
  GROUP BY ALL
)
SELECT country_group, country, rows
FROM per_text
WHERE country_group IN (SELECT country_group FROM per_text GROUP BY country_group HAVING count(*) >= 2)
