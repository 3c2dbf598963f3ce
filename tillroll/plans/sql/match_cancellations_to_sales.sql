-- Each cancelled line with the latest sale, not after it, of the same product to the same customer.
WITH firsts AS (
  SELECT * FROM invoice_lines
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY line_id
    ORDER BY ingested_at,
             (invoice_no IS NULL)::INT + (stock_code IS NULL)::INT + (description IS NULL)::INT + (quantity IS NULL)::INT
               + (invoice_date IS NULL)::INT + (unit_price IS NULL)::INT + (customer_id IS NULL)::INT + (country IS NULL)::INT,
             invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  ) = 1
), cancelled AS (
  SELECT * FROM firsts WHERE starts_with(invoice_no, 'C') AND quantity < 0
), sold AS (
  SELECT * FROM firsts WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0
), matched AS (
  SELECT c.line_id, s.line_id AS sale_line_id, s.invoice_no, s.quantity,
         epoch_us(c.invoice_date) - epoch_us(s.invoice_date) AS waited
  FROM cancelled c JOIN sold s
    ON c.customer_id = s.customer_id AND upper(c.stock_code) = upper(s.stock_code) AND s.invoice_date <= c.invoice_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.line_id ORDER BY s.invoice_date DESC, s.line_id DESC) = 1
)
SELECT c.line_id AS cancel_line_id, c.customer_id, -c.quantity::BIGINT AS cancelled_qty, m.sale_line_id,
       m.invoice_no AS sale_invoice_no, m.quantity AS sale_qty,
       (((m.waited::HUGEINT * 200 + 86400000000) // 172800000000)::DECIMAL(20,2) / 100)::DECIMAL(20,2) AS days_to_cancel
FROM cancelled c LEFT JOIN matched m ON c.line_id = m.line_id
