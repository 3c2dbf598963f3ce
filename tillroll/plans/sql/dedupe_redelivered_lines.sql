-- One row per line_id: the first delivery (smallest ingested_at).
SELECT line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, ingested_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY ingested_at, (invoice_no IS NULL)::INT + (stock_code IS NULL)::INT + (description IS NULL)::INT + (quantity IS NULL)::INT + (invoice_date IS NULL)::INT + (unit_price IS NULL)::INT + (customer_id IS NULL)::INT + (country IS NULL)::INT, invoice_no IS NULL, invoice_no, stock_code IS NULL, stock_code, description IS NULL, description, quantity IS NULL, quantity, invoice_date IS NULL, invoice_date, unit_price IS NULL, unit_price, customer_id IS NULL, customer_id, country IS NULL, country) AS r FROM invoice_lines
) WHERE r = 1
