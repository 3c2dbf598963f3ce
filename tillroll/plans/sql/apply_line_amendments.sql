-- Current lines: first deliveries with all amendments applied in (amended_at, amendment_id) order.
WITH firsts AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY ingested_at, (invoice_no IS NULL)::INT + (stock_code IS NULL)::INT + (description IS NULL)::INT + (quantity IS NULL)::INT + (invoice_date IS NULL)::INT + (unit_price IS NULL)::INT + (customer_id IS NULL)::INT + (country IS NULL)::INT, invoice_no IS NULL, invoice_no, stock_code IS NULL, stock_code, description IS NULL, description, quantity IS NULL, quantity, invoice_date IS NULL, invoice_date, unit_price IS NULL, unit_price, customer_id IS NULL, customer_id, country IS NULL, country) AS r FROM invoice_lines
  ) WHERE r = 1
), a AS (
  SELECT *, upper(trim(action)) AS act FROM line_amendments
), effects AS (
  SELECT line_id,
         BOOL_OR(act = 'DELETE') AS deleted,
         max(amendment_id) FILTER (WHERE act IN ('UPDATE', 'DELETE')) AS last_amendment_id,
         arg_max(new_quantity, (amended_at, amendment_id)) FILTER (WHERE act = 'UPDATE' AND new_quantity IS NOT NULL) AS q,
         arg_max(new_unit_price, (amended_at, amendment_id)) FILTER (WHERE act = 'UPDATE' AND new_unit_price IS NOT NULL) AS p,
         arg_max(new_description, (amended_at, amendment_id)) FILTER (WHERE act = 'UPDATE' AND new_description IS NOT NULL) AS d
  FROM a GROUP BY line_id
)
SELECT f.line_id, f.invoice_no, f.stock_code, COALESCE(e.d, f.description) AS description,
       COALESCE(e.q, f.quantity) AS quantity, f.invoice_date, COALESCE(e.p, f.unit_price) AS unit_price,
       f.customer_id, f.country, f.ingested_at, e.last_amendment_id
FROM firsts f LEFT JOIN effects e ON f.line_id = e.line_id
WHERE e.deleted IS NULL OR NOT e.deleted
