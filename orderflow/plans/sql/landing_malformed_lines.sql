WITH stripped AS (
  -- Quoted sections removed (an unterminated quote runs to the end), so
  -- the remaining commas separate fields.
  SELECT file_name, line_no, line,
         regexp_replace(line, '"[^"]*("|$)', '', 'g') AS bare
  FROM landing_lines
),
counted AS (
  SELECT file_name, line_no, line, length(bare) - length(replace(bare, ',', '')) + 1 AS fields
  FROM stripped
),
headers AS (
  SELECT file_name, fields AS expected_fields FROM counted WHERE line_no = 1
)
SELECT c.file_name, c.line_no, c.line, CAST(c.fields AS INTEGER) AS fields, CAST(h.expected_fields AS INTEGER) AS expected_fields
FROM counted c
JOIN headers h ON c.file_name = h.file_name
WHERE c.line_no > 1 AND c.line <> '' AND c.fields <> h.expected_fields
