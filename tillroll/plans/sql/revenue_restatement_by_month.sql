-- Each month's revenue as first loaded and after all amendments, and what made the difference.
WITH firsts AS (
  SELECT * FROM invoice_lines
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY line_id
    ORDER BY ingested_at,
             (invoice_no IS NULL)::INT + (stock_code IS NULL)::INT + (description IS NULL)::INT + (quantity IS NULL)::INT
               + (invoice_date IS NULL)::INT + (unit_price IS NULL)::INT + (customer_id IS NULL)::INT + (country IS NULL)::INT,
             invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  ) = 1
), updates AS (
  SELECT line_id,
         arg_max(new_quantity, (amended_at, amendment_id)) FILTER (WHERE new_quantity IS NOT NULL) AS quantity,
         arg_max(new_unit_price, (amended_at, amendment_id)) FILTER (WHERE new_unit_price IS NOT NULL) AS unit_price
  FROM line_amendments WHERE upper(trim(action)) = 'UPDATE' GROUP BY line_id
), amounts AS (
  SELECT date_trunc('month', f.invoice_date) AS invoice_month,
         f.line_id IN (SELECT line_id FROM line_amendments WHERE upper(trim(action)) = 'DELETE') AS gone,
         COALESCE(f.quantity * f.unit_price, 0) AS original,
         COALESCE(COALESCE(u.quantity, f.quantity) * COALESCE(u.unit_price, f.unit_price), 0) AS now
  FROM firsts f LEFT JOIN updates u ON f.line_id = u.line_id
)
SELECT invoice_month, SUM(original) AS original_revenue, COALESCE(SUM(original) FILTER (WHERE gone), 0) AS removed_revenue,
       COALESCE(SUM(now - original) FILTER (WHERE NOT gone), 0) AS changed_revenue,
       COALESCE(SUM(now) FILTER (WHERE NOT gone), 0) AS current_revenue,
       COUNT(*) FILTER (WHERE gone) AS removed_lines, COUNT(*) FILTER (WHERE NOT gone AND now <> original) AS changed_lines
FROM amounts GROUP BY invoice_month
