-- Stock codes sold under two or more description spellings, each spelling with its line count.
WITH pairs AS (
  SELECT stock_code, description, COUNT(*)::BIGINT AS line_count
  FROM invoice_lines WHERE description IS NOT NULL GROUP BY 1, 2
), marked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY stock_code)::BIGINT AS variant_count,
         description = MAX(description) OVER (PARTITION BY stock_code) AS is_greatest
  FROM pairs
)
SELECT stock_code, description, line_count, variant_count, is_greatest FROM marked WHERE variant_count >= 2
