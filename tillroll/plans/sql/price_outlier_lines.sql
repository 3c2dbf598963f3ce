-- Lines priced below half or above twice the exact median positive price of their stock code.
WITH positive AS (
  SELECT stock_code, unit_price FROM invoice_lines WHERE unit_price > 0
), numbered AS (
  SELECT stock_code, unit_price, ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY unit_price) AS pos,
         COUNT(*) OVER (PARTITION BY stock_code) AS n
  FROM positive
), medians AS (
  -- twice the median, in thousandths: exact
  SELECT stock_code, (SUM(unit_price) * 1000)::HUGEINT * (3 - COUNT(*)) AS m2
  FROM numbered WHERE pos IN ((n + 1) // 2, (n + 2) // 2) GROUP BY stock_code
), flagged AS (
  SELECT l.line_id, l.stock_code, l.unit_price, m.m2, (l.unit_price * 1000)::HUGEINT AS u
  FROM invoice_lines l JOIN medians m ON l.stock_code = m.stock_code
  WHERE l.unit_price IS NOT NULL AND ((l.unit_price * 1000)::HUGEINT * 4 < m.m2 OR (l.unit_price * 1000)::HUGEINT > m.m2)
)
SELECT line_id, stock_code, unit_price,
       (((m2 + 1) // 2)::DECIMAL(18,0) * 0.001)::DECIMAL(13,3) AS median_price,
       ((sign(u) * ((abs(u) * 2 * 2 * 10000 + m2) // (2 * m2)))::DECIMAL(18,0) * 0.0001)::DECIMAL(20,4) AS ratio
FROM flagged
