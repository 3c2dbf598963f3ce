-- One row per (line, broken rule).
WITH rules AS (
  SELECT line_id, ingested_at, unnest([
    CASE WHEN invoice_date IS NULL THEN 'missing_date' END,
    CASE WHEN invoice_date < TIMESTAMP '2010-12-01 00:00:00' OR invoice_date >= TIMESTAMP '2011-12-10 00:00:00' THEN 'date_outside_span' END,
    CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'missing_price' END,
    CASE WHEN unit_price < 0 THEN 'negative_price' END,
    CASE WHEN unit_price = 0 THEN 'zero_price' END,
    CASE WHEN description IS NULL THEN 'missing_description' END,
    CASE WHEN country IS NULL THEN 'missing_country' END,
    CASE WHEN starts_with(invoice_no, 'C') AND quantity > 0 THEN 'cancel_sign' END
  ]) AS rule
  FROM invoice_lines
)
SELECT line_id, ingested_at, rule FROM rules WHERE rule IS NOT NULL
